select object_name, line_no, table_name, if(doc is null, 'malformed', 'no_row') as reason, line
from lake_envelopes
where image is null
