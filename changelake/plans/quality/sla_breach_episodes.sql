with marked as (
    select *, count(*) filter (max_latency_seconds <= 600) over along as episode, lead(run_ts) over along as next_run
    from latency_log
    window along as (partition by table_name order by run_ts)
)
select
    table_name,
    min(run_ts) as first_run_ts,
    max(run_ts) as last_run_ts,
    count(*) as run_count,
    sum(event_count)::bigint as event_count,
    max(max_latency_seconds) as worst_seconds,
    last(next_run order by run_ts) as recovered_at
from marked
where max_latency_seconds > 600
group by table_name, episode
