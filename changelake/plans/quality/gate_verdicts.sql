-- The gate's two verdicts, without their free-text detail.
with last_load as (
    select * from latency_log where run_ts = (select max(run_ts) from latency_log)
), last_tests as (
    select * from gate_history order by run_ts desc limit 1
)
select
    'latency_sla' as check_name,
    if(max(max_latency_seconds) > 600, 'FAIL', 'PASS') as status,
    max(run_ts) as judged_run_ts,
    coalesce(string_agg(table_name, ', ' order by table_name) filter (max_latency_seconds > 600), '') as offenders,
    round_even(max(max_latency_seconds), 0)::bigint as worst_seconds
from last_load
union all
select
    'data_tests',
    coalesce(max(tests_status), 'FAIL'),
    max(run_ts),
    coalesce(string_agg(unique_id, ', ' order by unique_id) filter (failed), ''),
    null
from last_tests
left join result_entries using (run_ts)
