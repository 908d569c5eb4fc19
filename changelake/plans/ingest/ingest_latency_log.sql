with waits as (
    select table_name, timestamp '2026-04-05 00:05:00' as run_ts, (epoch_ms(run_ts) - ts_ms) / 1000 as seconds
    from lake_events
    where pending and ts_ms is not null
)
select
    run_ts,
    table_name,
    count(*) as event_count,
    avg(seconds) as avg_latency_seconds,
    max(seconds) as max_latency_seconds,
    list_sort(list(seconds))[least(count(*) - 1, count(*) * 95 // 100) + 1] as p95_latency_seconds
from waits
group by run_ts, table_name
