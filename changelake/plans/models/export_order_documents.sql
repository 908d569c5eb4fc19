with live as (
    select * from logged_changes
    where row_id is not null
    qualify row_number() over (partition by table_name, row_id order by __ts_ms desc nulls last, __seq desc) = 1
        and not __deleted
)
select
    o.order_id,
    o.status,
    o.total_amount,
    o.created_at,
    o.user_id,
    u.full_name,
    row_number() over (partition by o.order_id order by i.order_item_id)::int as item_no,
    i.order_item_id,
    i.product_id,
    i.quantity,
    i.unit_price,
    p.sku,
    p.name as product_name
from (select * from live where table_name = 'orders') o
join (select * from live where table_name = 'users') u on u.user_id = o.user_id
join (select * from live where table_name = 'order_items') i on i.order_id = o.order_id
left join (select * from live where table_name = 'products') p on p.product_id = i.product_id
window whole_order as (partition by o.order_id)
qualify bool_and(p.product_id is not null and i.quantity is not null and i.unit_price is not null) over whole_order
    and abs(o.total_amount::decimal(19, 2) - sum(i.quantity * i.unit_price::decimal(19, 2)) over whole_order) <= 0.01
