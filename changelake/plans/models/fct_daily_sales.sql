with days as (
    select created_at::date as order_date, count(distinct order_id) as order_count, sum(amount * 100)::bigint as cents
    from priced_orders
    group by all
)
select
    order_date,
    order_count,
    cents / 100 as revenue,
    sign(cents) * ((2 * abs(cents) + order_count) // nullif(2 * order_count, 0)) / 100 as avg_order_value
from days
