-- Logged and outstanding changes. By (stage, place) they are in their order of arrival.
select 0 as stage, __seq as place, * exclude (__seq, row_id, version) from logged_changes
union all by name
select * from outstanding_changes
