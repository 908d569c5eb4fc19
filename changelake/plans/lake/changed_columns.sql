with updates as (
    select
        table_name,
        row_id,
        list_filter(names, lambda name: if(
            name in ('price', 'total_amount', 'unit_price'),
            json_extract_string(old_row, name)::double is distinct from json_extract_string(new_row, name)::double,
            json_extract_string(old_row, name) is distinct from json_extract_string(new_row, name)
        )) as differing
    from lake_events
    where op = 'u' and old_row <> '{}' and new_row <> '{}'
)
select
    table_name,
    coalesce(array_to_string(list_sort(differing), ','), '') as changed,
    count(*) as update_count,
    count(distinct row_id) as key_count
from updates
group by all
