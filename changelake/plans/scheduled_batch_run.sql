with current_orders as (
    select distinct on (order_id) *
    from all_changes
    where table_name = 'orders' and stage < 2 and not __deleted
    order by order_id, __ts_ms desc nulls last, stage desc, place desc
), days as (
    select
        created_at::date as order_date,
        count(distinct order_id) as order_count,
        sum(total_amount::decimal(19, 2) * 100)::bigint as cents
    from current_orders
    group by all
)
select
    order_date,
    order_count,
    cents / 100 as revenue,
    sign(cents) * ((2 * abs(cents) + order_count) // nullif(2 * order_count, 0)) / 100 as avg_order_value
from days
