-- Each product once per order that holds it.
select distinct order_id, product_id from stg_order_items where order_id is not null and product_id is not null
