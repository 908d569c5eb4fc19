with in_lake as (
    select table_name, row_id, op, ts_ms, count(*) as lake_count
    from lake_events
    where not pending and row_id is not null and ts_ms is not null
    group by all
)
select e.table_name, e.row_id, op, ts_ms, lake_count, count(__seq) as log_count
from in_lake e
left join logged_changes l
    on l.table_name = e.table_name and l.row_id = e.row_id and __ts_ms = ts_ms and __op is not distinct from op
group by all
having count(__seq) <> lake_count
