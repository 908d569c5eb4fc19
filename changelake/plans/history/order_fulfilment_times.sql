select
    order_id,
    min(created_at) as created_at,
    min(updated_at) filter (status = 'PAID') as paid_at,
    min(updated_at) filter (status = 'SHIPPED') as shipped_at,
    min(updated_at) filter (status = 'DELIVERED') as delivered_at,
    min(updated_at) filter (status = 'CANCELLED') as cancelled_at,
    (epoch_us(delivered_at) - epoch_us(min(created_at))) / 1e6 as seconds_to_deliver
from orders_raw
where not __deleted and order_id is not null
group by order_id
