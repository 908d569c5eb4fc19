select distinct on (product_id) product_id, sku, name, category, price, created_at, updated_at
from products_raw
where not __deleted
order by product_id, __ts_ms desc nulls last, __seq desc
