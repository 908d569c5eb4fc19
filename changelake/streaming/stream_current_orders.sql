select order_id, user_id, status, total_amount, created_at, updated_at
from (select distinct on (order_id) * from order_topic_changes order by order_id, __ts_ms desc nulls last, place desc)
where not __deleted
