-- For each ordered pair of different products, the number of orders that hold both.
select a.product_id as product_a, b.product_id as product_b, count(*) as pair_orders
from order_products a
join order_products b on a.order_id = b.order_id and a.product_id <> b.product_id
group by all
