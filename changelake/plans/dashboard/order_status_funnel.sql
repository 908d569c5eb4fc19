with statuses_seen as (
    select date_trunc('week', min(created_at))::date as week_start, list(status) as seen
    from orders_raw
    where not __deleted and order_id is not null
    group by order_id
)
select
    week_start,
    count(*) as placed,
    count(*) filter (list_has_any(seen, ['PAID', 'SHIPPED', 'DELIVERED'])) as paid,
    count(*) filter (list_has_any(seen, ['SHIPPED', 'DELIVERED'])) as shipped,
    count(*) filter (list_contains(seen, 'DELIVERED')) as delivered,
    count(*) filter (list_contains(seen, 'CANCELLED')) as cancelled,
    delivered / placed as delivery_rate
from statuses_seen
group by week_start
