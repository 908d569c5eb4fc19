select distinct on (product_id) product_id, quantity, updated_at
from inventory_raw
where not __deleted
order by product_id, __ts_ms desc nulls last, __seq desc
