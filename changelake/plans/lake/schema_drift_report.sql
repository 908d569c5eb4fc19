with fields as (
    select *, json_keys(image) as present, unnest(list_distinct(json_keys(image) || names)) as field_name
    from lake_events
)
select
    table_name,
    field_name,
    if(list_contains(present, field_name), 'unknown', 'missing') as drift,
    count(*) as event_count,
    count(distinct object_name) as object_count,
    min(ts_ms) as first_ts_ms,
    max(ts_ms) as last_ts_ms
from fields
where list_contains(present, field_name) <> list_contains(names, field_name)
group by all
