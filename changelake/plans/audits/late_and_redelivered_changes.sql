with marked as (
    select
        *,
        row_number() over (partition by table_name, version, __op, __ts_ms, __deleted order by __seq) > 1
            as redelivered,
        max(__ts_ms) over (partition by table_name, row_id order by __seq) - __ts_ms as lateness
    from logged_changes
    where row_id is not null and __ts_ms is not null
)
select
    table_name,
    epoch_ms(__ts_ms)::date as change_date,
    count(*) as row_count,
    count(*) filter (redelivered) as redelivered_count,
    count(*) filter (not redelivered and lateness > 0) as late_count,
    max(lateness) filter (not redelivered and lateness > 0) as max_lateness_ms
from marked
group by all
