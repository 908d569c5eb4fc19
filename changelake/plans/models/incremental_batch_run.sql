with newest as (
    select *
    from all_changes
    where stage < 2 and not __deleted
    qualify 1 = row_number() over (
        partition by table_name, if(table_name = 'order_items', order_item_id, product_id)
        order by __ts_ms desc nulls last, stage desc, place desc
    )
), sales as (
    select
        product_id,
        count(distinct order_id) as order_count,
        sum(quantity)::bigint as units_sold,
        sum(quantity * unit_price::decimal(19, 2))::double as revenue
    from newest
    where table_name = 'order_items'
    group by all
)
select product_id, sku, name as product_name, category, order_count, units_sold, revenue, quantity as current_stock
from sales
join (select product_id, sku, name, category from newest where table_name = 'products') using (product_id)
left join (select product_id, quantity from newest where table_name = 'inventory') using (product_id)
