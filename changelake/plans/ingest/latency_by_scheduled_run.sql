with waits as (
    select
        table_name,
        time_bucket(interval 5 minute, uploaded_at) + interval 5 minute as run_ts,
        (epoch_ms(run_ts) - ts_ms) / 1000 as seconds
    from lake_events
    where ts_ms is not null
)
select
    run_ts,
    table_name,
    count(*) as event_count,
    avg(seconds) as avg_latency_seconds,
    max(seconds) as max_latency_seconds,
    list_sort(list(seconds))[least(count(*) - 1, count(*) * 95 // 100) + 1] as p95_latency_seconds,
    max(seconds) > 600 as breach
from waits
group by run_ts, table_name
