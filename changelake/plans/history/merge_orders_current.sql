with winners as (
    select distinct on (order_id) *
    from all_changes
    where table_name = 'orders' and stage < 2 and order_id is not null
    order by order_id, __ts_ms desc nulls last, stage desc, place desc
)
select order_id, user_id, status, total_amount, created_at, updated_at, stage = 1 as from_lake
from winners
where not __deleted
