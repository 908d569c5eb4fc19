select
    table_name,
    time_bucket(interval 5 minute, epoch_ms(ts_ms)) as window_start,
    count(*) as event_count,
    count(*) filter (op = 'c') as inserts,
    count(*) filter (op = 'u') as updates,
    count(*) filter (op = 'd') as deletes,
    max(floor(epoch_us(record_ts) / 1000)::bigint - ts_ms) as max_delay_ms
from topic_envelopes
where image is not null and ts_ms is not null
group by all
