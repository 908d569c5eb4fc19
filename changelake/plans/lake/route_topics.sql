select
    topic,
    starts_with(topic, 'shop.') as subscribed,
    if(subscribed, string_split(topic, '.')[-1], null) as table_name,
    count(*) as record_count,
    count(*) filter (record_value is null) as null_values,
    if(subscribed, count(record_value), 0) as landed_count,
    if(subscribed, coalesce(sum(strlen(record_value)), 0), 0)::bigint as landed_bytes
from topic_records
group by topic
