-- Current orders with their exact amount.
select *, total_amount::decimal(19, 2) as amount from stg_orders
