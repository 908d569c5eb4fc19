select distinct on (order_id) order_id, user_id, status, total_amount, created_at, updated_at
from orders_raw
where not __deleted
order by order_id, __ts_ms desc nulls last, __seq desc
