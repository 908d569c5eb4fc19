with model_keys (model, column_name, found) as (
    select 'stg_users', 'user_id', list(user_id::varchar) from stg_users
    union all select 'stg_products', 'product_id', list(product_id::varchar) from stg_products
    union all select 'stg_inventory', 'product_id', list(product_id::varchar) from stg_inventory
    union all select 'stg_orders', 'order_id', list(order_id::varchar) from stg_orders
    union all select 'stg_order_items', 'order_item_id', list(order_item_id::varchar) from stg_order_items
    union all select 'fct_daily_sales', 'order_date', list(order_date::varchar) from fct_daily_sales
    union all select 'fct_product_sales', 'product_id', list(product_id::varchar) from fct_product_sales
    union all select 'mart_user_purchase_summary', 'user_id', list(user_id::varchar) from mart_user_purchase_summary
), counted (model, column_name, test, failures) as (
    select model, column_name, 'unique', len(list_filter(map_values(list_histogram(found)), lambda n: n > 1))
    from model_keys
    union all
    select model, column_name, 'not_null', len(found) - list_count(found) from model_keys
    union all
    select 'stg_orders', 'status', 'accepted_values', count(*) from dq_accepted_values
    union all
    select 'stg_orders', 'total_amount', 'assert_order_total_matches_items', count(*)
    from assert_order_total_matches_items
    union all
    select model, column_name, 'relationships', count(missing_id)
    from (
        values ('stg_orders', 'user_id'), ('stg_order_items', 'order_id'), ('stg_order_items', 'product_id')
    ) as declared (model, column_name)
    left join dq_relationships using (model, column_name)
    group by model, column_name
)
select model, column_name, test, coalesce(failures, 0) as failures, if(failures > 0, 'fail', 'pass') as status
from counted
