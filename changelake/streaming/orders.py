"""Streaming jobs that maintain tables from the orders topic."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.envelope import BLANK, INSERT, MALFORMED
from changelake.functions.times import from_millis, duration_millis
from changelake.operators.latest import live
from changelake.operators.merge import Batch, KeyedTable, id_range_partition_expr
from changelake.plans.models.daily_totals import DAILY_MART, apply_order_changes
from changelake.sources.topics import (
    RECORD_ORDER,
    parse_table_envelopes,
    extract_topic_changes,
)
from changelake.sources.warehouse import Warehouse
from changelake.streaming.runner import process_available_records, start_merge_stream
from changelake.tables import ORDERS, STATUS_FLOW

LIVE_ORDERS = KeyedTable(
    "live_orders", ("order_id",), id_range_partition_expr("order_id")
)
MALFORMED_RECORDS = "malformed_records"

UNPAID_ORDERS = KeyedTable(
    "unpaid_orders", ("order_id",), id_range_partition_expr("order_id")
)
OPEN_DEADLINES = KeyedTable(
    "open_deadlines", UNPAID_ORDERS.keys, UNPAID_ORDERS.split_by
)
PAYMENT_TIMEOUT = timedelta(minutes=30)


def start_current_orders(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest change for each order, and quarantine values that are not a single JSON object."""
    is_malformed = col("kind").isin(MALFORMED, BLANK)

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        LIVE_ORDERS.keep_latest(
            batch,
            extract_topic_changes(batch_df, ORDERS).dropna(subset="order_id"),
            RECORD_ORDER,
        ).store()
        malformed = batch_df.filter(is_malformed).select(*records.columns)
        if not malformed.isEmpty():
            warehouse.write_partition(
                MALFORMED_RECORDS, f"batch={batch.number}", malformed.hint("rebalance")
            )

    envelopes = parse_table_envelopes(records, ORDERS).drop("before", "after")
    pruned_envelopes = envelopes.withColumn(
        "record_value", when(is_malformed, col("record_value"))
    )
    return start_merge_stream(
        "current_orders", pruned_envelopes, warehouse, merge_batch, every
    )


def start_daily_sales(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update daily sales incrementally. A newer version of an order replaces its previous contribution."""
    changes = extract_topic_changes(
        parse_table_envelopes(records, ORDERS), ORDERS
    ).dropna(subset="order_id")
    return start_merge_stream(
        "daily_sales",
        changes,
        warehouse,
        partial(apply_order_changes, order=RECORD_ORDER),
        every,
    )


def start_unpaid_orders(
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    term: timedelta = PAYMENT_TIMEOUT,
) -> StreamingQuery:
    """Flag orders that are neither deleted nor moved out of CREATED within ``term`` of their insert.

    The state store tracks when each order was placed and first settled; only updated orders are emitted.
    """
    event_ms = col("__ts_ms")
    is_settled = col("__deleted") | (col("status") != STATUS_FLOW[0])
    order_state = (
        extract_topic_changes(parse_table_envelopes(records, ORDERS), ORDERS)
        .dropna(subset=["order_id", "__ts_ms"])
        .groupBy("order_id")
        .agg(
            F.min(when(col("__op") == INSERT, event_ms)).alias("placed_ms"),
            F.min(when(is_settled, event_ms)).alias("settled_ms"),
            F.max(event_ms).alias("newest_ms"),
        )
        .withColumn("deadline_ms", col("placed_ms") + duration_millis(term))
    )
    return start_merge_stream(
        "unpaid_orders",
        order_state,
        warehouse,
        _update_unpaid_flags,
        every,
        stateful=True,
    )


def _update_unpaid_flags(batch: Batch, changed: DataFrame) -> None:
    """Flag overdue orders, and clear the flags of changed orders that turn out to have settled in time.

    Deadlines are compared with the latest event time seen, so consumer lag causes no false positives.
    Only deadlines after that time are rechecked in the next batch.
    """
    warehouse = batch.warehouse
    previous_clock_ms = lit(
        warehouse.progress(UNPAID_ORDERS.name).get("clock_ms")
    ).cast("bigint")
    clock_ms = changed.agg(greatest(F.max("newest_ms"), previous_clock_ms)).first()[0]
    warehouse.note_progress(UNPAID_ORDERS.name, clock_ms=clock_ms)
    unsettled = changed.filter(
        "placed_ms is not null and (settled_ms is null or settled_ms > deadline_ms)"
    ).select("order_id", "placed_ms", "deadline_ms")
    unchanged = warehouse.read(OPEN_DEADLINES.name, unsettled.schema).join(
        changed, "order_id", "left_anti"
    )
    candidates = unsettled.unionByName(unchanged)
    is_overdue = col("deadline_ms") <= lit(clock_ms)
    overdue = candidates.filter(is_overdue)
    affected_keys = changed.select("order_id").union(overdue.select("order_id"))
    UNPAID_ORDERS.upsert(batch, overdue, replacing=affected_keys).store()
    OPEN_DEADLINES.upsert(
        batch, unsettled.filter(~is_overdue), replacing=affected_keys
    ).store()


def stream_current_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of current orders directly from the orders topic, with deletes applied."""
    warehouse = process_available_records(spark, data_dir, output, start_current_orders)
    return live(warehouse.read(LIVE_ORDERS.name)).select(*ORDERS.columns)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily sales from the orders topic, correcting totals as orders change."""
    sales = process_available_records(spark, data_dir, output, start_daily_sales).read(
        DAILY_MART.name
    )
    return sales.select("order_date", "order_count", "revenue").fillna(0, "revenue")


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag new orders that are still in CREATED status after thirty minutes."""
    unpaid_orders = process_available_records(
        spark, data_dir, output, start_unpaid_orders
    ).read(UNPAID_ORDERS.name)
    return unpaid_orders.select(
        "order_id",
        from_millis(col("placed_ms")).alias("placed_at"),
        from_millis(col("deadline_ms")).alias("deadline_at"),
    )
