with old_orders as (
    select distinct on (order_id) order_id, created_at, total_amount::decimal(19, 2) as amount
    from orders_raw
    where not __deleted and (__ts_ms is null or epoch_ms(__ts_ms) < timestamp '2026-03-23')
    order by order_id, __ts_ms desc nulls last, __seq desc
), both_sides as (
    select false as is_new, * from old_orders
    union all select true, order_id, created_at, amount from priced_orders
)
select
    created_at::date as order_date,
    count(order_id) filter (not is_new) as old_order_count,
    count(order_id) filter (is_new) as new_order_count,
    coalesce(sum(amount) filter (not is_new), 0)::double as old_revenue,
    coalesce(sum(amount) filter (is_new), 0)::double as new_revenue
from both_sides
group by 1
having old_order_count <> new_order_count or old_revenue <> new_revenue
