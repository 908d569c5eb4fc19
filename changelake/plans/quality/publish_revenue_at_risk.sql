with judged as (
    select
        *,
        order_id is null
        or status not in ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED')
        or (user_id is not null and not exists (select 1 from stg_users u where u.user_id = o.user_id))
        or order_id in (
            select order_id from stg_order_items anti join stg_products using (product_id) where product_id is not null
        )
        or order_id in (select order_id from assert_order_total_matches_items) as fails
    from priced_orders o
)
select
    created_at::date as order_date,
    count(distinct order_id) as order_count,
    coalesce(sum(amount), 0)::double as revenue,
    count(*) filter (fails) as failing_orders,
    coalesce(sum(amount) filter (fails), 0)::double as revenue_at_risk
from judged
group by all
