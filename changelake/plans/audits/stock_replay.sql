-- Replays step by step: a step is [units, 1] for a sale and [units, 0] for the opening stock or a restock.
with levels as (
    select *, lag(quantity) over (partition by product_id order by __ts_ms, __seq) as previous
    from inventory_raw
    where not __deleted and product_id is not null and quantity is not null and __ts_ms is not null
), products as (
    select
        product_id,
        min([__ts_ms, __seq]) as opened,
        first(quantity order by __ts_ms, __seq) as opening_stock,
        coalesce(sum(quantity - previous) filter (quantity > previous), 0)::bigint as units_restocked,
        last(quantity order by __ts_ms, __seq) as logged_stock
    from levels
    group by product_id
), sales as (
    select distinct on (order_item_id) *
    from order_items_raw
    where not __deleted and order_item_id is not null and product_id is not null and quantity is not null
        and __ts_ms is not null
    order by order_item_id, __ts_ms, __seq
), steps as (
    select product_id, __ts_ms, __seq, 0 as is_sale, quantity - coalesce(previous, 0) as units
    from levels
    where previous is null or quantity > previous
    union all
    select product_id, __ts_ms, __seq, 1, quantity
    from sales
    join products using (product_id)
    where [__ts_ms, __seq] >= opened
), replayed as (
    select
        product_id,
        sum(units * is_sale)::bigint as units_sold,
        list_reduce(
            list([units, is_sale] order by __ts_ms, __seq, is_sale),
            lambda stock, step: [if(step[2] = 1, greatest(stock[1] - step[1], 0), stock[1] + step[1]), 0]
        )[1] as replayed_stock
    from steps
    group by product_id
)
select product_id, opening_stock, units_restocked, units_sold, replayed_stock, logged_stock
from products
join replayed using (product_id)
