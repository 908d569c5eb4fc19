with files as (
    select object_name, table_name, dt, count(*) filter (line <> '') as lines
    from lake_lines
    where dt is not null
    group by all
)
select
    table_name,
    dt,
    count(*) as object_count,
    sum(strlen(content))::bigint as byte_count,
    sum(lines)::bigint as line_count,
    count(*) filter (loaded_at is null) as pending_objects,
    min(uploaded_at) filter (loaded_at is null) as oldest_pending_at
from files
join lake_objects using (object_name)
left join ingest_log using (object_name)
group by all
