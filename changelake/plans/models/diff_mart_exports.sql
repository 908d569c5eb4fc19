with baseline as (
    select epoch_ms(timestamp '2026-03-29') as until_ms
), old_items as (
    select distinct on (order_item_id) * from order_items_raw, baseline
    where not __deleted and coalesce(__ts_ms < until_ms, true)
    order by order_item_id, __ts_ms desc nulls last, __seq desc
), old_products as (
    select distinct on (product_id) * from products_raw, baseline
    where not __deleted and coalesce(__ts_ms < until_ms, true)
    order by product_id, __ts_ms desc nulls last, __seq desc
), old_stock as (
    select distinct on (product_id) * from inventory_raw, baseline
    where not __deleted and coalesce(__ts_ms < until_ms, true)
    order by product_id, __ts_ms desc nulls last, __seq desc
), old_sales as (
    select
        product_id,
        sku,
        name as product_name,
        category,
        count(distinct order_id) as order_count,
        sum(i.quantity)::bigint as units_sold,
        sum(i.quantity * unit_price::decimal(19, 2))::double as revenue,
        s.quantity as current_stock
    from old_items i
    join old_products using (product_id)
    left join old_stock s using (product_id)
    group by all
), compared as (
    select
        coalesce(o.product_id, n.product_id) as product_id,
        case
            when o.product_id is null then 'added' when n.product_id is null then 'removed' else 'changed'
        end as change,
        o.revenue as old_revenue,
        n.revenue as new_revenue,
        concat_ws(
            ',',
            if(nullif(o.sku, '') is distinct from nullif(n.sku, ''), 'sku', null),
            if(nullif(o.product_name, '') is distinct from nullif(n.product_name, ''), 'product_name', null),
            if(nullif(o.category, '') is distinct from nullif(n.category, ''), 'category', null),
            if(o.order_count is distinct from n.order_count, 'order_count', null),
            if(o.units_sold is distinct from n.units_sold, 'units_sold', null),
            if(o.revenue is distinct from n.revenue, 'revenue', null),
            if(o.current_stock is distinct from n.current_stock, 'current_stock', null)
        ) as differing
    from old_sales o
    full join fct_product_sales n on o.product_id = n.product_id
)
select * exclude (differing), if(change = 'changed', differing, null) as changed_columns
from compared
where change <> 'changed' or differing <> ''
