with closing as (
    select distinct on (product_id, day) *, epoch_ms(__ts_ms)::date as day
    from inventory_raw
    where product_id is not null and __ts_ms is not null
    order by product_id, day, __ts_ms desc, __seq desc
), calendar as (
    select
        product_id,
        unnest(generate_series(min(day), (select max(day) from closing), interval 1 day))::date as snapshot_date
    from closing
    group by product_id
)
select c.product_id, snapshot_date, quantity, day < snapshot_date as carried
from calendar c
asof join closing s on s.product_id = c.product_id and snapshot_date >= day
where not __deleted
