with fates as (
    select
        created_at::date as order_date,
        amount,
        case
            when not exists (select 1 from stg_orders_apply_deletes k where k.order_id is not distinct from o.order_id)
                then 'deleted'
            when status = 'CANCELLED' then 'cancelled'
            else 'net'
        end as fate
    from priced_orders o
)
select
    order_date,
    coalesce(sum(amount), 0)::double as gross_revenue,
    coalesce(sum(amount) filter (fate = 'deleted'), 0)::double as deleted_revenue,
    coalesce(sum(amount) filter (fate = 'cancelled'), 0)::double as cancelled_revenue,
    coalesce(sum(amount) filter (fate = 'net'), 0)::double as net_revenue
from fates
group by order_date
