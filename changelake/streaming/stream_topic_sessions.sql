with arrivals as (
    select *, record_ts - lag(record_ts) over (partition by topic, partition_id order by record_ts) as silence
    from topic_records
    where starts_with(topic, 'shop.')
), numbered as (
    select
        *,
        count(*) filter (silence > interval 600 second)
            over (partition by topic, partition_id order by record_ts) as session
    from arrivals
)
select topic, partition_id, min(record_ts) as first_ts, max(record_ts) as last_ts, count(*) as record_count
from numbered
group by topic, partition_id, session
