-- The gate's alerts, without their free-text message.
with late as (
    select
        run_ts as judged_run_ts,
        string_agg(
            table_name || '(' || round_even(max_latency_seconds, 0)::bigint || 's)', ', '
            order by
                list_position(['users', 'products', 'inventory', 'orders', 'order_items'], table_name) nulls last,
                table_name
        ) as offenders
    from latency_log
    where max_latency_seconds > 600
    group by run_ts
), failing_files as (
    select run_ts, json_extract(if(json_valid(results_json), results_json, null), '$.results[*]') as entries
    from gate_history
    join test_runs using (run_ts)
    where tests_status = 'FAIL'
)
select run_ts, 'latency_sla' as check_name, offenders from gate_history join late using (judged_run_ts)
union all
select
    run_ts,
    'data_tests',
    coalesce(array_to_string([e ->> 'unique_id' for e in entries if (e ->> 'status') in ('fail', 'error')], ', '), '')
from failing_files
