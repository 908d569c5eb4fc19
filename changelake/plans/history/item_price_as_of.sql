with prices as (
    select product_id, updated_at, arg_max(price, __seq) as list_price
    from products_raw
    where not __deleted and price is not null and updated_at is not null
    group by all
)
select
    order_item_id,
    i.product_id,
    created_at,
    unit_price,
    list_price,
    unit_price::decimal(19, 2) <> list_price::decimal(19, 2) as off_list
from stg_order_items i
asof left join prices p on p.product_id = i.product_id and created_at >= updated_at
