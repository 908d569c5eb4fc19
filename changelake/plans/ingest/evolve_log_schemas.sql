with numbered as (
    select
        *,
        (select coalesce(max(__seq), 0) from logged_changes)
            + row_number() over (order by table_no, object_name, line_no) as __seq
    from lake_events
    where pending
), named as (
    select table_name, __seq, image, names, unnest(json_keys(image)) as column_name from numbered
), cells as (
    select
        table_name,
        __seq,
        column_name,
        json_extract_string(image, column_name) as cell,
        case
            when json_type(image, column_name) = 'BOOLEAN' then 'boolean'
            when json_type(image, column_name) = 'VARCHAR' then 'string'
            when json_type(image, column_name) in ('OBJECT', 'ARRAY') then 'nested'
            when json_type(image, column_name) <> 'DOUBLE' and try_cast(cell as bigint) is not null then 'bigint'
            else 'double'
        end as kind
    from named
    where regexp_full_match(column_name, '[a-z][a-z0-9_]*') and not list_contains(names, column_name)
        and cell is not null
), typed as (
    select
        table_name,
        column_name,
        case
            when count(distinct kind) = 1 then nullif(min(kind), 'nested')
            when bool_and(kind in ('bigint', 'double')) then 'double'
        end as column_type
    from cells
    group by table_name, column_name
)
select
    table_name,
    __seq,
    column_name,
    column_type,
    if(column_type = 'boolean', cell, null)::boolean as flag_value,
    if(column_type = 'bigint', cell, null)::bigint as integer_value,
    if(column_type = 'double', cell, null)::double as number_value,
    if(column_type = 'string', cell, null) as text_value
from cells
join typed using (table_name, column_name)
where column_type is not null
