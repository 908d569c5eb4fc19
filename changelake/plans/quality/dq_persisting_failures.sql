with marked as (
    select *, count(*) filter (not failed) over along as streak, lead(run_ts) over along as next_run
    from result_entries
    where starts_with(unique_id, 'test.')
    window along as (partition by unique_id order by run_ts)
)
select
    unique_id,
    min(run_ts) as first_run_ts,
    max(run_ts) as last_run_ts,
    count(*) as run_count,
    max(failures) as max_failures,
    last(next_run order by run_ts) as healed_at
from marked
where failed
group by unique_id, streak
having count(*) >= 2
