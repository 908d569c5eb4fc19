with staged as (
    select 'users' as table_name, to_json(s) as fields from stg_users s
    union all select 'products', to_json(s) from stg_products s
    union all select 'inventory', to_json(s) from stg_inventory s
    union all select 'orders', to_json(s) from stg_orders s
    union all select 'order_items', to_json(s) from stg_order_items s
)
select
    'stg_' || table_name as model,
    column_name,
    count(fields) as row_count,
    count(fields) - count(json_extract_string(fields, column_name)) as null_rows,
    if(null_rows > 0, 'fail', 'pass') as status
from (select table_name, unnest(names) as column_name from source_columns)
left join staged using (table_name)
group by table_name, column_name
