-- The typed events that the logs lack: those of pending files (stage 1), then those of the topics (stage 2).
with waiting as (
    select
        1 as stage,
        row_number() over (order by table_no, object_name, line_no) as place,
        table_name, uploaded_at, image, op, ts_ms
    from lake_events
    where pending
    union all by name
    select
        2 as stage,
        row_number() over (order by topic, partition_id, record_offset) as place,
        table_name, topic, image, op, ts_ms
    from topic_envelopes
    where image is not null
), decoded as (
    select *, map(names, list_transform(names, lambda name: json_extract_string(image, name))) as fields
    from waiting
    join source_columns using (table_name)
)
select
    stage,
    place,
    table_name,
    topic,
    uploaded_at,
    fields['user_id']::bigint as user_id,
    fields['email'] as email,
    fields['full_name'] as full_name,
    make_timestamp(fields['signup_at']::bigint) as signup_at,
    fields['product_id']::bigint as product_id,
    fields['sku'] as sku,
    fields['name'] as name,
    fields['category'] as category,
    fields['price']::double as price,
    fields['quantity']::bigint as quantity,
    fields['order_id']::bigint as order_id,
    fields['status'] as status,
    fields['total_amount']::double as total_amount,
    fields['order_item_id']::bigint as order_item_id,
    fields['unit_price']::double as unit_price,
    make_timestamp(fields['created_at']::bigint) as created_at,
    make_timestamp(fields['updated_at']::bigint) as updated_at,
    op as __op,
    ts_ms as __ts_ms,
    coalesce(op = 'd', false) as __deleted
from decoded
