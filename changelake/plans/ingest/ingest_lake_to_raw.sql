select
    table_name,
    place + (select coalesce(max(__seq), 0) from logged_changes) as __seq,
    * exclude (stage, place, table_name, topic, uploaded_at)
from outstanding_changes
where stage = 1
