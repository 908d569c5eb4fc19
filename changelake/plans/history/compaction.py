"""Compact the change logs by dropping superseded versions that no longer affect any staging view."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from changelake.errors import VerificationError
from changelake.functions.per_table import union_source_tables
from changelake.functions.times import epoch_millis
from changelake.operators.latest import latest_per_key
from changelake.plans.ingest.load import (
    INGEST,
    apply_pending_renames,
    last_seq,
    read_stored_log,
)
from changelake.session import map_in_parallel
from changelake.sources.dataset import LOGS, open_warehouse
from changelake.sources.warehouse import BASE_PARTITION, STAGED, Warehouse
from changelake.tables import SOURCE_TABLES, VERSION_ORDER_COLUMNS, SourceTable


def compacted(log: DataFrame, key: str, horizon: datetime) -> DataFrame:
    """Return all changes from ``horizon`` on, plus each key's latest change and latest non-delete before it.

    The latest change determines the state when deletes are applied, the latest non-delete when they are ignored.
    """
    is_recent = col("__ts_ms") >= epoch_millis(horizon)
    newest_first = Window.partitionBy(key).orderBy(
        *[desc_nulls_last(name) for name in VERSION_ORDER_COLUMNS]
    )
    retained = (
        latest_per_key(log.filter(~is_recent | isnull("__ts_ms")), [key, "__deleted"])
        .withColumn("__newest", row_number().over(newest_first) == 1)
        .filter("__newest or not __deleted")
        .drop("__newest")
    )
    return retained.unionByName(log.filter(is_recent))


def verify_same_state(
    original_log: DataFrame, compacted_log: DataFrame, table: SourceTable
) -> None:
    """Raise unless every key has the same latest version in both logs, both including and excluding deletes."""
    combined = original_log.withColumn("__shrunk", lit(False)).unionByName(
        compacted_log.withColumn("__shrunk", lit(True))
    )
    versioned = combined.withColumn(
        "version", struct(*VERSION_ORDER_COLUMNS, xxhash64("__deleted", *table.columns))
    )
    version = col("version")

    def latest_versions_match(condition: str) -> Column:
        before, after = (
            F.max(when(expr(f"{side} and {condition}"), version))
            for side in ("not __shrunk", "__shrunk")
        )
        return before.eqNullSafe(after)

    comparison = versioned.groupBy(table.key).agg(
        (latest_versions_match("true") & latest_versions_match("not __deleted")).alias(
            "same"
        )
    )
    if mismatch_count := comparison.filter("not same").count():
        raise VerificationError(
            f"compacting {table.log} would change the latest state of {mismatch_count} keys"
        )


def compact_logs(warehouse: Warehouse, horizon: datetime) -> None:
    """Compact the five logs in parallel, each into one partition, and publish them only if all pass verification.

    The verified output is recorded in the ingest progress first, so the next ingest can finish an interrupted publish.
    """
    apply_pending_renames(warehouse)
    # This also records the highest sequence number, which must not be reused even if its row is dropped.
    is_committed = col("__seq") <= last_seq(warehouse)
    with warehouse.folder.scratch(STAGED) as scratch:
        scratch_warehouse = Warehouse(warehouse.spark, warehouse.folder / scratch)

        def compact(table: SourceTable) -> None:
            log = read_stored_log(warehouse, table).filter(is_committed)
            compacted_log = scratch_warehouse.write_partition(
                table.log, BASE_PARTITION, compacted(log, table.key, horizon)
            )
            verify_same_state(log, compacted_log, table)

        map_in_parallel(warehouse.spark, compact, SOURCE_TABLES)
        warehouse.note_progress(INGEST, compacted=scratch)
        apply_pending_renames(warehouse)


def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: datetime = datetime(2026, 3, 23),
) -> DataFrame:
    """Drop superseded changes before ``horizon`` without affecting any staging view, and return the retained rows."""
    warehouse = open_warehouse(spark, data_dir, output, *LOGS)
    compact_logs(warehouse, horizon)
    return union_source_tables(
        lambda table: warehouse.read(table.log).selectExpr(
            "__seq", f"{table.key} as row_id", "__ts_ms", "__deleted"
        )
    )
