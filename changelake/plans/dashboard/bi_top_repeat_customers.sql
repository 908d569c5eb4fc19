select
    row_number() over (order by lifetime_value desc, user_id)::int as place,
    user_id,
    full_name,
    email,
    total_orders,
    lifetime_value
from mart_user_purchase_summary
where total_orders > 1
qualify place <= 10
