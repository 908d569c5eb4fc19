select object_name, loaded_at, false as is_new, null::bigint as rows_loaded from ingest_log
union all
select object_name, timestamp '2026-04-05 00:05:00', true, events from lake_files where pending
