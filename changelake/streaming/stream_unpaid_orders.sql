with placed as (
    select order_id, epoch_ms(min(__ts_ms)) as placed_at, placed_at + interval 30 minute as deadline_at
    from order_topic_changes
    where __op = 'c'
    group by order_id
)
select *
from placed p
where deadline_at <= (select epoch_ms(max(__ts_ms)) from order_topic_changes)
    and not exists (
        select 1
        from order_topic_changes c
        where c.order_id = p.order_id and epoch_ms(__ts_ms) <= deadline_at and (__deleted or status <> 'CREATED')
    )
