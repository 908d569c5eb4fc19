-- Every line of every lake file, stripped and numbered. table_no is the loading order, null for other tables.
select
    object_name,
    uploaded_at,
    split_part(object_name, '/', 2) as table_name,
    list_position(['users', 'products', 'inventory', 'orders', 'order_items'], table_name) as table_no,
    try_cast(regexp_extract(object_name, '^raw/[^/]+/dt=([^/]+)/', 1) as date) as dt,
    generate_subscripts(string_split(content, chr(10)), 1)::bigint as line_no,
    trim(unnest(string_split(content, chr(10))), ' ' || chr(9) || chr(13)) as line
from lake_objects
where starts_with(object_name, 'raw/')
