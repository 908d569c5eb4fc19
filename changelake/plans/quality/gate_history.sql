with runs as (
    select
        *,
        (select max(run_ts) from latency_log l where l.run_ts <= t.run_ts) as judged_run_ts,
        (select count(*) from result_entries e where e.run_ts = t.run_ts and failed) as failed_tests
    from test_runs t
), late_loads as (
    select distinct run_ts as late_run from latency_log where max_latency_seconds > 600
)
select
    run_ts,
    judged_run_ts,
    if(late_run is null, 'PASS', 'FAIL') as latency_status,
    failed_tests,
    if(json_valid(results_json) and failed_tests = 0, 'PASS', 'FAIL') as tests_status,
    latency_status = 'PASS' and tests_status = 'PASS' as gate_passed
from runs
left join late_loads on late_run = judged_run_ts
