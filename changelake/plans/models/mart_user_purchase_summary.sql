with bought as (
    select
        user_id,
        count(distinct order_id) as n,
        sum(amount) as spent,
        min(created_at) as first_order_at,
        max(created_at) as last_order_at
    from priced_orders
    group by all
)
select
    user_id,
    full_name,
    email,
    coalesce(n, 0) as total_orders,
    coalesce(spent, 0)::double as lifetime_value,
    first_order_at,
    last_order_at,
    total_orders > 1 as is_repeat_customer
from stg_users
left join bought using (user_id)
