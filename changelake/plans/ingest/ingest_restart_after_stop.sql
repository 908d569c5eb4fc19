with loaded as (
    select *, 1 + (uploaded_at >= timestamp '2026-04-01')::int + (uploaded_at >= timestamp '2026-04-03')::int as run_no
    from lake_events
    where pending
)
select
    row_number() over (order by run_no, table_no, object_name, line_no) as __seq,
    run_no,
    table_name,
    object_name,
    row_id,
    ts_ms as __ts_ms
from loaded
