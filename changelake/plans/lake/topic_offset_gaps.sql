select
    topic,
    partition_id,
    lag(record_offset) over along + 1 as first_missing,
    record_offset - 1 as last_missing,
    record_offset - lag(record_offset) over along - 1 as missing_count,
    lag(record_ts) over along as before_ts,
    record_ts as after_ts
from (select distinct topic, partition_id, record_offset, record_ts from topic_records)
window along as (partition by topic, partition_id order by record_offset)
qualify missing_count > 0
