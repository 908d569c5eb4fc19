select table_name, dt, row_number() over (partition by table_name, dt order by object_name, line_no) as line_no, line
from lake_lines
where dt is not null and line <> ''
