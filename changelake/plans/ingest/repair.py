"""Repair the change logs from previously loaded lake files. History whose source files have expired is preserved.

Load order is the only tiebreaker for changes to a row within the same millisecond. If one of them is missing or
duplicated, all of them are therefore removed and re-appended in file order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, to_json, when

from changelake.errors import VerificationError
from changelake.functions.added_fields import to_evolved_change_rows, with_row_fields
from changelake.functions.per_table import dispatch_by_table, union_source_tables
from changelake.operators.lookup import broadcast_if_small, filter_by_keys
from changelake.operators.timeline import with_cumulative_offsets
from changelake.plans.ingest.load import (
    added_columns,
    apply_pending_renames,
    last_seq,
    read_loaded_files,
    read_stored_log,
)
from changelake.plans.lake.event_reports import (
    filter_valid_events,
    find_load_mismatches,
)
from changelake.session import map_in_parallel, materialize
from changelake.sources.dataset import LOGS, open_warehouse, read_lake
from changelake.sources.lake import INGEST, Lake, lake_events
from changelake.sources.warehouse import BASE_PARTITION, STAGED, Warehouse
from changelake.tables import INGEST_LOG, SOURCE_TABLES, SourceTable

REPAIRS = "log_repairs"
REPAIR_SCHEMA = "action string, table_name string, __seq bigint, row_id bigint, __op string, __ts_ms bigint"


def repair_logs(lake: Lake, warehouse: Warehouse) -> None:
    """Restore missing rows and remove duplicates. Every removed or appended row is recorded in full in ``REPAIRS``.

    Repaired logs are staged and replace the originals only if they match the source files. If interrupted after
    that, the next repair or ingest completes the swap. A correct log owned by the warehouse is not rewritten.
    """
    apply_pending_renames(warehouse)
    spark = warehouse.spark
    seq_before = last_seq(warehouse)
    added = added_columns(warehouse)
    logs = {
        table: read_stored_log(warehouse, table).filter(col("__seq") <= seq_before)
        for table in SOURCE_TABLES
    }
    events = materialize(_read_loaded_events(lake, warehouse))
    replay_events = materialize(
        events.join(
            find_load_mismatches(events, logs),
            ["table_name", "row_id", "ts_ms"],
            "left_semi",
        )
    )
    replay_counts = dict(replay_events.groupBy("table_name").count().collect())
    if not replay_counts:
        return
    replay_events = materialize(
        _assign_sequence_numbers(replay_events, seq_before, sum(replay_counts.values()))
    )

    def build_replay_rows(table: SourceTable) -> DataFrame:
        table_events = with_row_fields(
            replay_events.filter(col("table_name") == table.name)
        )
        return to_evolved_change_rows(
            table_events,
            table,
            added.get(table.name, {}),
            "__seq",
            expr("object_name as __object"),
        )

    def get_replay_keys(table: SourceTable) -> DataFrame:
        return broadcast_if_small(
            build_replay_rows(table).select(table.key, "__op", "__ts_ms"),
            replay_counts.get(table.name, 0),
        )

    def build_audit_rows(table: SourceTable) -> DataFrame:
        action = when(col("__seq") > seq_before, "appended").otherwise("removed")
        affected_rows = filter_by_keys(logs[table], get_replay_keys(table)).unionByName(
            build_replay_rows(table)
        )
        row_json = to_json(
            struct(*affected_rows.columns),
            {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        )
        id_columns = ("__seq", col(table.key).alias("row_id"), "__op", "__ts_ms")
        return affected_rows.select(
            action.alias("action"), *id_columns, row_json.alias("row_json")
        )

    with warehouse.folder.scratch(STAGED) as staging_dir:
        staging = Warehouse(spark, warehouse.folder / staging_dir)

        def repair_log(table: SourceTable) -> DataFrame:
            if table.name not in replay_counts and not warehouse.borrowed_paths(
                table.log
            ):
                return logs[table]
            unaffected_rows = filter_by_keys(
                logs[table], get_replay_keys(table), "left_anti"
            )
            return staging.write_partition(
                table.log,
                BASE_PARTITION,
                unaffected_rows.unionByName(build_replay_rows(table)),
            )

        repaired_logs = dict(
            zip(
                SOURCE_TABLES,
                map_in_parallel(spark, repair_log, SOURCE_TABLES),
                strict=True,
            )
        )
        if mismatch := find_load_mismatches(events, repaired_logs).first():
            raise VerificationError(
                f"the repaired logs would still disagree with the lake: {mismatch}"
            )
        staging.write_partition(
            REPAIRS,
            BASE_PARTITION,
            read_repairs(warehouse).unionByName(union_source_tables(build_audit_rows)),
        )
        warehouse.note_progress(
            INGEST,
            compacted=staging_dir,
            last_seq=seq_before + sum(replay_counts.values()),
        )
        apply_pending_renames(warehouse)


def read_repairs(warehouse: Warehouse) -> DataFrame:
    """Read the audit log of rows removed or appended by repairs. ``row_json`` holds each full row."""
    return warehouse.read(REPAIRS, f"{REPAIR_SCHEMA}, row_json string")


def _read_loaded_events(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Read valid events from loaded files, retaining raw text only for tables with added columns."""
    events = filter_valid_events(lake_events(lake.objects()))
    raw_line = when(
        col("table_name").isin(list(added_columns(warehouse))), col("line")
    ).alias("line")
    projected = events.select(
        "table_name",
        "object_name",
        "line_no",
        "row_id",
        "image",
        "op",
        "ts_ms",
        raw_line,
    )
    return projected.join(read_loaded_files(warehouse), "object_name", "left_semi")


def _assign_sequence_numbers(
    events: DataFrame, seq_before: int, event_count: int
) -> DataFrame:
    """Assign ``__seq`` from ``seq_before + 1`` in global load order. Large inputs are processed in slices."""
    table_no = dispatch_by_table(lambda table: lit(SOURCE_TABLES.index(table)))
    keyed_events = events.withColumns(
        {"first_seq": lit(seq_before + 1), "table_no": table_no}
    )
    with_offsets = with_cumulative_offsets(
        keyed_events,
        ["first_seq"],
        ["table_no", "object_name", "line_no"],
        event_count,
        earlier=lit(1),
    )
    return with_offsets.select(*events.columns, expr("first_seq + earlier as __seq"))


def repair_logs_from_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore missing log rows and remove duplicates based on the loaded files, and return the affected rows."""
    warehouse = open_warehouse(spark, data_dir, output, INGEST_LOG, *LOGS)
    repair_logs(read_lake(spark, data_dir), warehouse)
    return read_repairs(warehouse).drop("row_json")
