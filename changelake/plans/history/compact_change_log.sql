with aged as (
    select
        table_name, __seq, row_id, __ts_ms, __deleted,
        coalesce(epoch_ms(__ts_ms) < timestamp '2026-03-23', true) as is_old
    from logged_changes
)
select * exclude (is_old)
from aged
qualify not is_old
    or 1 = row_number() over (partition by table_name, row_id, is_old order by __ts_ms desc nulls last, __seq desc)
    or not __deleted and 1 = row_number() over (
        partition by table_name, row_id, is_old, __deleted order by __ts_ms desc nulls last, __seq desc
    )
