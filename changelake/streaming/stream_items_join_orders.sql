with inserts as (
    select *, json_extract_string(new_row, '$.order_id')::bigint as order_id
    from topic_envelopes
    where op = 'c' and ts_ms is not null and topic in ('shop.public.orders', 'shop.public.order_items')
), items as (
    select distinct
        json_extract_string(new_row, '$.order_item_id')::bigint as order_item_id, order_id, ts_ms as item_ts_ms
    from inserts
    where table_name = 'order_items' and order_id is not null
), placed as (
    select distinct order_id, json_extract_string(new_row, '$.user_id')::bigint as user_id, ts_ms as order_ts_ms
    from inserts
    where table_name = 'orders'
)
select i.*, user_id, order_ts_ms
from items i
left join placed o on o.order_id = i.order_id and order_ts_ms between item_ts_ms - 600000 and item_ts_ms + 600000
