with recursive nodes as (
    select product_id, count(product_b) as neighbour_count, sum(pair_orders) as weight, count(*) over () as n
    from (select distinct product_id from order_products)
    left join shared_orders on product_a = product_id
    group by product_id
), flows (giver, taker, share, spread) as (
    -- Every product also has a row to itself, which says whether it spreads its score over all.
    select product_a, product_b, pair_orders / weight, 0 from shared_orders join nodes on product_id = product_a
    union all
    select product_id, product_id, 0, (neighbour_count = 0)::int from nodes
), scores (iteration, product_id, n, score) as (
    select 0, product_id, n, 1 / n from nodes
    union all
    select iteration + 1, taker, n, 0.15 / n + 0.85 * (sum(score * share) + sum(sum(score * spread)) over () / n)
    from scores
    join flows on giver = product_id
    where iteration < 10
    group by iteration, taker, n
)
select product_id, neighbour_count, score from nodes join scores using (product_id) where iteration = 10
