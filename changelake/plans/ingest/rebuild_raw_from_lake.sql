with numbered as (
    select object_name, op, row_id, row_number() over (order by table_no, object_name, line_no) as seq from lake_events
)
select
    object_name,
    table_name,
    count(seq) as row_count,
    count(*) filter (op = 'd') as delete_count,
    count(distinct row_id) as key_count,
    min(seq) as first_seq,
    max(seq) as last_seq
from lake_files
left join numbered using (object_name)
group by all
