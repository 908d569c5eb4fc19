-- Current items with their exact amount.
select *, quantity * unit_price::decimal(19, 2) as amount from stg_order_items
