with levels as (
    select *, count(*) filter (quantity > 0) over along as streak, lead(__ts_ms) over along as next_ms
    from inventory_raw
    where not __deleted and product_id is not null and quantity is not null and __ts_ms is not null
    window along as (partition by product_id order by __ts_ms, __seq)
), periods as (
    select
        product_id,
        first(__seq order by __ts_ms, __seq) as start_seq,
        epoch_ms(min(__ts_ms)) as started_at,
        epoch_ms(last(next_ms order by __ts_ms, __seq)) as ended_at
    from levels
    where quantity <= 0
    group by product_id, streak
)
select p.product_id, start_seq, started_at, ended_at, coalesce(sum(quantity), 0)::bigint as units_ordered
from periods p
left join stg_order_items i
    on i.product_id = p.product_id
    and created_at >= started_at and created_at < coalesce(ended_at, timestamp 'infinity')
group by all
