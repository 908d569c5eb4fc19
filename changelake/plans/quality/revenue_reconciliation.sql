with classed as (
    select
        *,
        case
            when not exists (select 1 from stg_users u where u.user_id = o.user_id) then 'unknown_user'
            when not exists (select 1 from stg_order_items i where i.order_id = o.order_id) then 'no_items'
            else 'matched'
        end as bucket
    from priced_orders o
), counted (bucket, is_order, amount, known_product) as (
    select bucket, true, amount, false from classed
    union all
    select coalesce(bucket, 'unknown_order'), false, i.amount, product_id in (select product_id from stg_products)
    from priced_items i
    left join classed using (order_id)
)
select
    bucket,
    count(*) filter (is_order) as order_count,
    count(*) filter (not is_order) as item_count,
    coalesce(sum(amount) filter (is_order), 0)::double as order_revenue,
    coalesce(sum(amount) filter (not is_order), 0)::double as item_revenue,
    coalesce(sum(amount) filter (known_product), 0)::double as known_product_revenue
from counted
group by bucket
