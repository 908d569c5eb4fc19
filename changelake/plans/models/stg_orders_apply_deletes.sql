select order_id, user_id, status, total_amount, created_at, updated_at
from (select distinct on (order_id) * from orders_raw order by order_id, __ts_ms desc nulls last, __seq desc)
where not __deleted
