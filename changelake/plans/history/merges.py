"""Tables that are bootstrapped from a change log and then updated incrementally from new lake files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changelake.functions.envelope import to_change_rows
from changelake.operators.latest import latest_per_key, live
from changelake.operators.merge import (
    Batch,
    KeyedTable,
    Merge,
    id_range_partition_expr,
    next_batch,
)
from changelake.operators.periods import attribute_periods
from changelake.session import cached
from changelake.sources.dataset import open_output, read_lake, read_table
from changelake.sources.lake import Lake, lake_events
from changelake.sources.warehouse import Warehouse
from changelake.tables import INGEST_LOG, ORDERS, USERS, SourceTable

# On timestamp ties, log rows sort first by sequence number, then pending changes by file name and line number.
ARRIVAL_ORDER = ("__ts_ms", "__file", "__place")

CURRENT_ORDERS = KeyedTable(
    "orders_current", ("order_id",), id_range_partition_expr("order_id")
)

# No-op changes are kept too: they can become real changes when a late-arriving event sorts just before them.
USER_CHANGES = KeyedTable(
    "user_changes", ("user_id",), id_range_partition_expr("user_id")
)
USER_HISTORY = KeyedTable(
    "users_history", ("user_id",), id_range_partition_expr("user_id")
)
USER_ATTRIBUTES = ("email", "full_name")


def get_logged_changes(log: DataFrame) -> DataFrame:
    """Return the log's rows with the ``ARRIVAL_ORDER`` columns."""
    return log.withColumnRenamed("__seq", "__place").withColumn(
        "__file", lit(None).cast("string")
    )


def get_pending_changes(
    lake: Lake, ingest_log: DataFrame, table: SourceTable
) -> DataFrame:
    """Return the changes in a table's pending files, with the ``ARRIVAL_ORDER`` columns."""
    events = lake_events(lake.pending(ingest_log, [table]), [table])
    return to_change_rows(
        events,
        table,
        col("object_name").alias("__file"),
        col("line_no").alias("__place"),
    )


def merge_orders(batch: Batch, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes. An older change never overwrites a newer one or restores a deleted order."""
    CURRENT_ORDERS.keep_latest(
        batch, changes.dropna(subset="order_id"), ARRIVAL_ORDER
    ).store()


def merge_users(batch: Batch, changes: DataFrame) -> None:
    """Merge ``changes`` into the SCD Type 2 user history. A late-arriving change may split a closed period."""
    dedup_keys = ["user_id", "__ts_ms"]
    valid_changes = changes.dropna(subset=dedup_keys).select(
        "user_id", *USER_ATTRIBUTES, "__deleted", *ARRIVAL_ORDER
    )
    merged = USER_CHANGES.fold(
        batch, valid_changes, lambda df: latest_per_key(df, dedup_keys, ARRIVAL_ORDER)
    ).pinned()
    periods = attribute_periods(merged.after, "user_id", USER_ATTRIBUTES, ARRIVAL_ORDER)
    USER_HISTORY.upsert(batch, periods, replacing=merged.keys).store()
    merged.store()


def _merge_pending_changes(
    warehouse: Warehouse,
    data_dir: str,
    table: SourceTable,
    target: KeyedTable,
    merge: Merge,
) -> DataFrame:
    """Bootstrap ``target`` from the table's log if needed, merge the pending files, and return the updated table."""
    spark = warehouse.spark
    if not warehouse.progress(target.name):
        with next_batch(warehouse, target.name) as batch:
            merge(batch, get_logged_changes(read_table(spark, data_dir, table.log)))
    pending = get_pending_changes(
        read_lake(spark, data_dir), read_table(spark, data_dir, INGEST_LOG), table
    )
    with cached(pending), next_batch(warehouse, target.name) as batch:
        merge(batch, pending)
    return warehouse.read(target.name)


def merge_orders_current(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the lake's new order changes, including deletes and late arrivals, into the current orders table."""
    orders = _merge_pending_changes(
        open_output(spark, output), data_dir, ORDERS, CURRENT_ORDERS, merge_orders
    )
    return live(orders).select(
        *ORDERS.columns, col("__file").isNotNull().alias("from_lake")
    )


def merge_users_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the lake's new user changes into the SCD Type 2 history of emails and names."""
    return _merge_pending_changes(
        open_output(spark, output), data_dir, USERS, USER_HISTORY, merge_users
    )
