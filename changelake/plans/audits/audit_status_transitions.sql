with steps as (
    select
        __seq,
        order_id,
        __ts_ms,
        lag(status) over (partition by order_id order by __ts_ms, __seq) as from_status,
        status as to_status
    from orders_raw
    where not __deleted and order_id is not null and status is not null and __ts_ms is not null
)
select *
from steps
where from_status <> to_status
    and [from_status, to_status] not in (['CREATED', 'PAID'], ['PAID', 'SHIPPED'], ['SHIPPED', 'DELIVERED'])
    and not (from_status in ('CREATED', 'PAID', 'SHIPPED') and to_status = 'CANCELLED')
