with replayed as (
    select * from lake_events semi join lake_raw_reconciliation using (table_name, row_id, ts_ms) where not pending
)
select 'removed' as action, table_name, __seq, row_id, __op, __ts_ms
from logged_changes l
semi join replayed e
    on l.table_name = e.table_name and l.row_id = e.row_id and __ts_ms = ts_ms and __op is not distinct from op
union all
select
    'appended',
    table_name,
    (select coalesce(max(__seq), 0) from logged_changes) + row_number() over (order by table_no, object_name, line_no),
    row_id,
    op,
    ts_ms
from replayed
