with closing as (
    select distinct on (order_id, day) *, epoch_ms(__ts_ms)::date as day
    from orders_raw
    where order_id is not null and __ts_ms is not null
    order by order_id, day, __ts_ms desc, __seq desc
), calendar as (
    select
        order_id,
        unnest(generate_series(min(day), (select max(day) from closing), interval 1 day))::date as snapshot_date
    from closing
    group by order_id
)
select
    snapshot_date,
    status,
    count(*) as order_count,
    coalesce(sum(total_amount::decimal(19, 2)), 0)::double as open_amount
from calendar c
asof join closing s on s.order_id = c.order_id and snapshot_date >= day
where not __deleted and status in ('CREATED', 'PAID', 'SHIPPED')
group by all
