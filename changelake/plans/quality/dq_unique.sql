select 'stg_users' as model, 'email' as column_name, email as duplicate_value, count(*) as n_records
from stg_users where email is not null group by email having count(*) > 1
union all
select 'stg_products', 'sku', sku, count(*)
from stg_products where sku is not null group by sku having count(*) > 1
