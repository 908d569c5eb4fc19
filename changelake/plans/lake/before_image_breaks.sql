with first_copies as (
    select distinct on (table_name, line) *
    from lake_events
    where row_id is not null and ts_ms is not null
    order by table_name, line, object_name, line_no
), chained as (
    select *, lag(new_row) over along as previous, lag(ts_ms) over along as previous_ts_ms
    from first_copies
    window along as (partition by table_name, row_id order by ts_ms, object_name, line_no)
)
select object_name, line_no, table_name, row_id, ts_ms, previous_ts_ms
from chained
where old_row <> '{}' and previous <> '{}' and 0 < len(list_filter(names, lambda name: if(
    name in ('price', 'total_amount', 'unit_price'),
    json_extract_string(old_row, name)::double is distinct from json_extract_string(previous, name)::double,
    json_extract_string(old_row, name) is distinct from json_extract_string(previous, name)
)))
