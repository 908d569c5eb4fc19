select
    table_name,
    count(*) filter (stage = 1) as waiting_in_lake,
    count(*) filter (stage = 2) as waiting_in_topic,
    epoch_ms(max(__ts_ms) filter (stage = 0)) as loaded_until,
    epoch_ms(min(__ts_ms) filter (stage > 0)) as oldest_waiting_at,
    case
        when waiting_in_lake + waiting_in_topic = 0 or oldest_waiting_at > timestamp '2026-04-12' then 0
        else (epoch_ms(timestamp '2026-04-12') - epoch_ms(oldest_waiting_at)) / 1e3
    end as behind_seconds,
    coalesce(behind_seconds > 600, true) as stale
from all_changes
group by table_name
