with unmatched as (
    select 'stg_orders' as model, 'user_id' as column_name, order_id as child_id, user_id as missing_id
    from stg_orders anti join stg_users using (user_id)
    union all
    select 'stg_order_items', 'order_id', order_item_id, order_id
    from stg_order_items anti join stg_orders using (order_id)
    union all
    select 'stg_order_items', 'product_id', order_item_id, product_id
    from stg_order_items anti join stg_products using (product_id)
    union all
    select 'stg_inventory', 'product_id', product_id, product_id
    from stg_inventory anti join stg_products using (product_id)
)
select * from unmatched where missing_id is not null
