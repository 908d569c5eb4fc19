-- The records of the shop's topics. doc is null if a value is malformed, image if it carries no row.
select
    *,
    string_split(topic, '.')[-1] as table_name,
    -- json_valid also accepts trailing commas, NaN and Infinity, which are not JSON.
    regexp_matches(regexp_replace(record_value, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[]}]|NaN|Infinity') as lax,
    case
        when json_valid(record_value) and not lax then if(json_type(record_value) = 'OBJECT', record_value, null)
    end as doc,
    json_extract_string(doc, '$.before') as old_row,
    json_extract_string(doc, '$.after') as new_row,
    coalesce(nullif(new_row, '{}'), old_row) as image,
    json_extract_string(doc, '$.op') as op,
    json_extract_string(doc, '$.ts_ms')::bigint as ts_ms
from topic_records
where starts_with(topic, 'shop.')
