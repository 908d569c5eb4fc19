with user_events as (
    select * from lake_events where table_name = 'users'
), user_changes as (
    select user_id, __ts_ms as ts_ms, '' as object_name, __seq as place, __deleted as deleted from users_raw
    union all
    select row_id, ts_ms, object_name, line_no, coalesce(op = 'd', false) from user_events where pending
), newest as (
    select distinct on (user_id) user_id, deleted
    from user_changes
    order by user_id, ts_ms desc nulls last, object_name desc, place desc
), sides as (
    select 'before' as side, object_name, line_no, old_row as fields from user_events
    union all
    select 'after', object_name, line_no, new_row from user_events
), images as (
    select 'log' as image, 'users_raw' as object_name, __seq as position, user_id, email, full_name from users_raw
    union all
    select side, object_name, line_no, (fields ->> 'user_id')::bigint, fields ->> 'email', fields ->> 'full_name'
    from sides
    where fields <> '{}'
)
select
    image,
    object_name,
    position,
    user_id,
    if(deleted, null, email) as email,
    if(deleted, null, full_name) as full_name
from images
left join newest using (user_id)
