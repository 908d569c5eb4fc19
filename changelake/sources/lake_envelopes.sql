-- The non-blank lines of the five tables. doc is null if a line is malformed, image if it carries no row.
select
    *,
    -- json_valid also accepts trailing commas, NaN and Infinity, which are not JSON.
    regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[]}]|NaN|Infinity') as lax,
    case when json_valid(line) and not lax then if(json_type(line) = 'OBJECT', line, null) end as doc,
    json_extract_string(doc, '$.before') as old_row,
    json_extract_string(doc, '$.after') as new_row,
    coalesce(nullif(new_row, '{}'), old_row) as image,
    json_extract_string(doc, '$.op') as op,
    json_extract_string(doc, '$.ts_ms')::bigint as ts_ms,
    object_name not in (select object_name from ingest_log) as pending
from lake_lines
where table_no is not null and line <> ''
