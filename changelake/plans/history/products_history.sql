with moments as (
    select distinct on (product_id, __ts_ms) *, json_array(sku, name, category, price)::varchar as state
    from products_raw
    where product_id is not null and __ts_ms is not null
    order by product_id, __ts_ms, __seq desc
), bounds as (
    select *
    from moments
    window along as (partition by product_id order by __ts_ms)
    qualify __deleted or lag(__deleted, 1, true) over along or state <> lag(state) over along
), periods as (
    select *, epoch_ms(lead(__ts_ms) over (partition by product_id order by __ts_ms)) as valid_to from bounds
)
select product_id, sku, name, category, price, epoch_ms(__ts_ms) as valid_from, valid_to, valid_to is null as is_current
from periods
where not __deleted
