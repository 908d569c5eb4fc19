with sales as (
    select
        product_id,
        count(distinct order_id) as order_count,
        sum(quantity)::bigint as units_sold,
        sum(amount)::double as revenue
    from priced_items
    group by all
)
select product_id, sku, name as product_name, category, order_count, units_sold, revenue, quantity as current_stock
from sales
join stg_products using (product_id)
left join stg_inventory using (product_id)
