-- The lake's lines that carry a row, with that row's primary key.
select *, json_extract_string(image, '$.' || names[1])::bigint as row_id
from lake_envelopes
join source_columns using (table_name)
where image is not null
