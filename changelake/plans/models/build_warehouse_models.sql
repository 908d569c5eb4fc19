select 'stg_users' as model, 'view' as kind, count(*) as row_count, null::double as revenue from stg_users
union all select 'stg_products', 'view', count(*), null from stg_products
union all select 'stg_inventory', 'view', count(*), null from stg_inventory
union all select 'stg_orders', 'view', count(*), null from stg_orders
union all select 'stg_order_items', 'view', count(*), null from stg_order_items
union all select 'fct_daily_sales', 'table', count(*), coalesce(sum(revenue::decimal(22, 2)), 0)::double
from fct_daily_sales
union all select 'fct_product_sales', 'table', count(*), coalesce(sum(revenue::decimal(22, 2)), 0)::double
from fct_product_sales
union all
select 'mart_user_purchase_summary', 'table', count(*), coalesce(sum(lifetime_value::decimal(22, 2)), 0)::double
from mart_user_purchase_summary
