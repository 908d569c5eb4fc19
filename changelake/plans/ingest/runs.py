"""Ingest entry points that run on a data directory and each return a different report on the load."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from changelake.errors import MalformedLineError
from changelake.functions.per_table import union_source_tables
from changelake.functions.times import time_literal
from changelake.plans.ingest.load import (
    ingest,
    read_loaded_files,
    write_latency_log,
    rebuild,
    read_stored_log,
    read_ingest_log,
    write_load,
)
from changelake.session import cached, create_local_df, new_work_dir
from changelake.sources.dataset import LOGS, open_output, open_warehouse, read_lake
from changelake.sources.lake import lake_events
from changelake.sources.warehouse import Warehouse
from changelake.tables import INGEST_LOG, LATENCY_LOG, SourceTable

logger = logging.getLogger(__name__)

DEFAULT_RUN_TS = datetime(2026, 4, 5, 0, 5)

ALL_LOG_COLUMNS = (
    "table_name __seq user_id email full_name signup_at product_id sku name category price quantity order_id "
    "status total_amount order_item_id unit_price created_at updated_at __op __ts_ms __deleted"
).split()


def read_loaded_changes(warehouse: Warehouse) -> DataFrame:
    """Union the five stored logs, selecting source file, row key, sequence number, timestamp and delete flag."""

    def read_change_metadata(table: SourceTable) -> DataFrame:
        renames = {"__object": "object_name", table.key: "row_id"}
        return (
            read_stored_log(warehouse, table)
            .select(*renames, "__seq", "__ts_ms", "__deleted")
            .withColumnsRenamed(renames)
        )

    return union_source_tables(read_change_metadata)


def summarize_rows_per_file(warehouse: Warehouse) -> DataFrame:
    """Return the row, delete and distinct key counts and the sequence range stored for each loaded file."""
    file_stats = (
        read_loaded_changes(warehouse)
        .groupBy("object_name")
        .agg(
            count("*").alias("row_count"),
            count_if("__deleted").alias("delete_count"),
            count_distinct("row_id").alias("key_count"),
            F.min("__seq").alias("first_seq"),
            F.max("__seq").alias("last_seq"),
        )
    )
    files = read_ingest_log(warehouse).select("object_name", "table_name")
    return files.join(file_stats, "object_name", "left").fillna(
        0, ["row_count", "delete_count", "key_count"]
    )


def ingest_lake_to_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new lake files into the five change logs and return the appended rows."""
    result = ingest(
        read_lake(spark, data_dir),
        open_warehouse(spark, data_dir, output, INGEST_LOG, *LOGS),
    )

    def get_appended_rows(table: SourceTable) -> DataFrame:
        return (
            result.written[table.log]
            if table.log in result.written
            else create_local_df(spark, [], table.log_schema)
        )

    return union_source_tables(get_appended_rows).select(*ALL_LOG_COLUMNS)


def ingest_strict_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest in strict mode, stopping at the first malformed line, and return the outcome for each pending file."""
    lake = read_lake(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, output, INGEST_LOG)
    pending = lake.pending(read_loaded_files(warehouse)).select(
        "object_name", "table_name"
    )
    failed_object = None
    try:
        ingest(lake, warehouse, strict=True)
    except MalformedLineError as error:
        logger.error("ingest stopped: %s", error)
        failed_object = error.object_name
    outcome = (
        when(col("rows_loaded").isNotNull(), "LOADED")
        .when(col("object_name") == lit(failed_object), "FAILED")
        .otherwise("NOT_REACHED")
    )
    return pending.join(
        read_ingest_log(warehouse), ["object_name", "table_name"], "left"
    ).select(
        "object_name",
        "table_name",
        outcome.alias("outcome"),
        coalesce("rows_loaded", lit(0)).alias("rows_loaded"),
    )


def ingest_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime] = (datetime(2026, 4, 1), datetime(2026, 4, 3)),
    interrupted_run: int = 2,
) -> DataFrame:
    """Simulate crash recovery by loading the lake incrementally and interrupting one run.

    Each of ``run_times`` triggers a run over the files uploaded before it. One more run covers all files,
    and a final run must be a no-op. The interrupted run writes its rows, aborts before recording its files,
    and is retried. Every run reopens the warehouse, as a new process would. Returns each stored change
    with the run that loaded it.
    """
    full_lake = read_lake(spark, data_dir)
    root = output or new_work_dir(spark)
    snapshots = [*map(full_lake.uploaded_before, run_times), full_lake, full_lake]
    for run_no, lake in enumerate(snapshots, start=1):
        if run_no == interrupted_run:
            interrupted_warehouse = open_warehouse(spark, data_dir, root, INGEST_LOG)
            write_load(
                lake.pending(read_loaded_files(interrupted_warehouse)),
                interrupted_warehouse,
                log_latency=False,
                record_files=False,
            )
        warehouse = open_warehouse(spark, data_dir, root, INGEST_LOG)
        ingest(lake, warehouse, log_latency=False)
    changes = read_loaded_changes(warehouse).join(
        read_ingest_log(warehouse), ["table_name", "object_name"]
    )
    return changes.select(
        "__seq", "run_no", "table_name", "object_name", "row_id", "__ts_ms"
    )


def rebuild_raw_from_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Discard the stored logs, reload the entire lake and return per-file statistics."""
    warehouse = open_output(spark, output)
    rebuild(read_lake(spark, data_dir), warehouse)
    return summarize_rows_per_file(warehouse)


def ingest_file_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Run an ingest and return the ingest log with this run's entries flagged as ``is_new``."""
    warehouse = open_warehouse(spark, data_dir, output, INGEST_LOG)
    is_new = col("run_no").eqNullSafe(
        ingest(read_lake(spark, data_dir), warehouse, run_ts).run_no
    )
    return read_ingest_log(warehouse).select(
        "object_name",
        "loaded_at",
        is_new.alias("is_new"),
        when(is_new, col("rows_loaded")).alias("rows_loaded"),
    )


def ingest_latency_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Log the latency of each table's pending changes as of ``run_ts``: count, mean, maximum and exact p95.

    This runs only the measurement step of an ingest. If ``run_ts`` is already logged, its rows are returned as is.
    """
    warehouse = open_warehouse(spark, data_dir, output, INGEST_LOG)
    existing_stats = warehouse.read(LATENCY_LOG).filter(
        col("run_ts") == time_literal(run_ts)
    )
    if not existing_stats.isEmpty():
        return existing_stats
    events = lake_events(
        read_lake(spark, data_dir).pending(read_loaded_files(warehouse))
    )
    with cached(events.select("table_name", "ts_ms")) as pending_events:
        return write_latency_log(warehouse, pending_events, run_ts)
