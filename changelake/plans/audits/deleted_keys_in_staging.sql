select
    table_name,
    row_id,
    last(__seq order by __ts_ms nulls first, __seq) as delete_seq,
    epoch_ms(max(__ts_ms)) as deleted_at,
    last(__seq order by __ts_ms nulls first, __seq) filter (not __deleted) as live_seq
from logged_changes
where row_id is not null
group by table_name, row_id
having last(__deleted order by __ts_ms nulls first, __seq) and live_seq is not null
