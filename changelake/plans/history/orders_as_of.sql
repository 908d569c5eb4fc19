with known as (
    select distinct on (order_id) *
    from orders_raw
    where order_id is not null and epoch_ms(__ts_ms) <= timestamp '2026-03-01'
    order by order_id, __ts_ms desc, __seq desc
)
select order_id, user_id, status, total_amount, created_at, updated_at from known where not __deleted
