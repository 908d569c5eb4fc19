select status, count(*) as n_records
from stg_orders
where status not in ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED')
group by status
