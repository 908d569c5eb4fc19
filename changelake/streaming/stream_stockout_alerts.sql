with sold_out as (
    select distinct json_extract_string(new_row, '$.product_id')::bigint as product_id, ts_ms
    from topic_envelopes
    where topic = 'shop.public.inventory'
        and try_cast(json_extract_string(old_row, '$.quantity') as bigint) > 0
        and try_cast(json_extract_string(new_row, '$.quantity') as bigint) <= 0
)
select product_id, ts_ms, sku, name as product_name
from sold_out
left join stg_products using (product_id)
where product_id is not null and ts_ms is not null
