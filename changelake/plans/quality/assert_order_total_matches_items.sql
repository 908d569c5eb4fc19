select order_id, total_amount as order_total, of_items::double as items_total
from priced_orders
join (select order_id, sum(amount) as of_items from priced_items group by all) using (order_id)
where abs(amount - of_items) >= 0.02
