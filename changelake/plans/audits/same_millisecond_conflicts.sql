select
    table_name,
    row_id,
    __ts_ms,
    count(*) as row_count,
    count(distinct version) as version_count,
    max(__seq) as winning_seq
from logged_changes
where not __deleted and row_id is not null and __ts_ms is not null
group by all
having count(distinct version) > 1
