select
    (select coalesce(sum(amount), 0)::double from priced_orders) as total_revenue,
    (select count(distinct order_id) from priced_orders) as total_orders,
    count(*) as user_count,
    count(*) filter (m.total_orders >= 1) as buyer_count,
    count(*) filter (m.total_orders >= 2) as repeat_count,
    repeat_count / nullif(user_count, 0) as repeat_rate,
    repeat_count / nullif(buyer_count, 0) as repeat_rate_buyers
from mart_user_purchase_summary m
