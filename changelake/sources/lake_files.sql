-- The files of the five tables, with their number of events and whether any line is malformed.
select
    object_name,
    table_name,
    table_no,
    object_name not in (select object_name from ingest_log) as pending,
    (select count(image) from lake_envelopes e where e.object_name = l.object_name) as events,
    object_name in (select object_name from lake_envelopes where doc is null) as malformed
from lake_lines l
where line_no = 1 and table_no is not null
