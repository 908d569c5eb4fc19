select distinct on (order_item_id) order_item_id, order_id, product_id, quantity, unit_price, created_at
from order_items_raw
where not __deleted
order by order_item_id, __ts_ms desc nulls last, __seq desc
