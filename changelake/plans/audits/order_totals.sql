select
    order_id,
    count(*) as item_count,
    count(distinct product_id) as product_count,
    sum(quantity)::bigint as units,
    sum(amount)::double as items_total
from priced_items
where order_id is not null
group by order_id
