select
    run_ts::date as run_date,
    unique_id,
    count(*) as run_count,
    count(*) filter (failed) as failed_runs,
    coalesce(sum(failures) filter (failed), 0)::bigint as violating_rows,
    failed_runs / run_count as failure_rate
from result_entries
where starts_with(unique_id, 'test.')
group by 1, 2
