with visible as (
    select
        table_name,
        order_item_id,
        order_id,
        min(if(stage = 0, timestamp '2026-03-30', time_bucket(interval 5 minute, uploaded_at) + interval 5 minute))
            as since
    from all_changes
    where stage < 2 and not __deleted and order_id is not null
    group by all
)
select
    i.order_item_id,
    i.order_id,
    i.since as orphan_from,
    o.since as healed_at,
    o.since is null or o.since > i.since + interval 5 minute as lasting
from visible i
left join visible o on o.table_name = 'orders' and o.order_id = i.order_id
where i.table_name = 'order_items' and i.order_item_id is not null and (o.since is null or o.since > i.since)
