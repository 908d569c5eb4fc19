with popularity as (select product_id, count(*) as n from order_products group by all)
select
    product_a,
    product_b,
    pair_orders,
    a.n as orders_a,
    b.n as orders_b,
    pair_orders * (select count(distinct order_id) from order_products) / (a.n * b.n) as lift
from shared_orders
join popularity a on a.product_id = product_a
join popularity b on b.product_id = product_b
where product_a < product_b and pair_orders >= 2
