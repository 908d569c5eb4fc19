-- The five logs stacked. row_id is the primary key, and version stands for the values of all source columns.
select 'users' as table_name, user_id as row_id, *,
    json_array(user_id, email, full_name, signup_at, updated_at)::varchar as version
from users_raw
union all by name
select 'products' as table_name, product_id as row_id, *,
    json_array(product_id, sku, name, category, price, created_at, updated_at)::varchar as version
from products_raw
union all by name
select 'inventory' as table_name, product_id as row_id, *,
    json_array(product_id, quantity, updated_at)::varchar as version
from inventory_raw
union all by name
select 'orders' as table_name, order_id as row_id, *,
    json_array(order_id, user_id, status, total_amount, created_at, updated_at)::varchar as version
from orders_raw
union all by name
select 'order_items' as table_name, order_item_id as row_id, *,
    json_array(order_item_id, order_id, product_id, quantity, unit_price, created_at)::varchar as version
from order_items_raw
