-- The columns of each source table, the primary key first.
select 'users' as table_name, ['user_id', 'email', 'full_name', 'signup_at', 'updated_at'] as names
union all select 'products', ['product_id', 'sku', 'name', 'category', 'price', 'created_at', 'updated_at']
union all select 'inventory', ['product_id', 'quantity', 'updated_at']
union all select 'orders', ['order_id', 'user_id', 'status', 'total_amount', 'created_at', 'updated_at']
union all select 'order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'created_at']
