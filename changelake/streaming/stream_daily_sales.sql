with newest as (
    select distinct on (order_id) *
    from order_topic_changes
    where not __deleted
    order by order_id, __ts_ms desc nulls last, place desc
)
select
    created_at::date as order_date,
    count(*) as order_count,
    coalesce(sum(total_amount::decimal(19, 2)), 0)::double as revenue
from newest
group by all
