-- One row per entry of each readable results file.
with entries as (
    select run_ts, unnest(json_extract(if(json_valid(results_json), results_json, null), '$.results[*]')) as entry
    from test_runs
)
select
    run_ts,
    json_extract_string(entry, '$.unique_id') as unique_id,
    json_extract_string(entry, '$.status') in ('fail', 'error') as failed,
    json_extract_string(entry, '$.failures')::bigint as failures
from entries
