"""Join order item inserts to order inserts across two topics that advance independently.

Spark's stream-stream outer join emits an unmatched item only after the watermark has passed its join window.
Here either side can be arbitrarily late, so all inserts seen so far are stored by order ID, and each
micro-batch recomputes the join only for the affected orders. An item appears as unmatched until its order arrives.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.envelope import INSERT
from changelake.functions.times import floor_div, duration_millis
from changelake.operators.merge import Batch, KeyedTable, id_range_partition_expr
from changelake.sources.topics import parse_table_envelopes, topic_of
from changelake.sources.warehouse import Warehouse
from changelake.streaming.runner import process_available_records, start_merge_stream
from changelake.tables import ORDER_ITEMS, ORDERS

SEEN_INSERTS = KeyedTable(
    "seen_inserts", ("order_id",), id_range_partition_expr("order_id")
)
MATCHES = KeyedTable("item_matches", SEEN_INSERTS.keys, SEEN_INSERTS.split_by)
MAX_JOIN_INTERVAL = timedelta(minutes=10)


def extract_order_and_item_inserts(records: DataFrame) -> DataFrame:
    """Extract inserts from both topics. ``own_id`` is ``order_item_id`` for items and ``user_id`` for orders."""
    is_item = col("topic") == topic_of(ORDER_ITEMS)
    item_or_user_id = when(is_item, col("after.order_item_id")).otherwise(
        col("after.user_id")
    )
    return (
        parse_table_envelopes(records, ORDERS, ORDER_ITEMS)
        .filter(col("op") == INSERT)
        .select(
            is_item.alias("is_item"),
            "after.order_id",
            item_or_user_id.alias("own_id"),
            "ts_ms",
        )
        .dropna(subset=["order_id", "ts_ms"])
    )


def match_items(inserts: DataFrame, within: timedelta) -> DataFrame:
    """Left join each item to every insert of its order whose timestamp differs by at most ``within``.

    Unmatched items appear once, with null order columns. Only the same and adjacent time buckets are compared.
    """
    interval_ms = duration_millis(within)
    time_bucket = floor_div(col("ts_ms"), interval_ms)
    items = inserts.filter("is_item").select("own_id", "order_id", "ts_ms", time_bucket)
    items = items.toDF("order_item_id", "order_id", "item_ts_ms", "slot")
    candidate_buckets = explode(sequence(time_bucket - 1, time_bucket + 1))
    orders = inserts.filter("not is_item").select(
        "own_id", "order_id", "ts_ms", candidate_buckets
    )
    orders = orders.toDF("user_id", "new_order_id", "order_ts_ms", "near_slot")
    join_conditions = [
        col("order_id") == col("new_order_id"),
        col("slot") == col("near_slot"),
        F.abs(col("item_ts_ms") - col("order_ts_ms")) <= interval_ms,
    ]
    return items.join(orders, join_conditions, "left").drop(
        "slot", "near_slot", "new_order_id"
    )


def start_item_matching(
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within: timedelta = MAX_JOIN_INTERVAL,
) -> StreamingQuery:
    """Start a query that upserts item matches. Each match is written in the micro-batch where its later side arrives."""

    def merge_batch(batch: Batch, new_inserts: DataFrame) -> None:
        state_update = SEEN_INSERTS.fold(
            batch, new_inserts, lambda inserts: inserts.distinct()
        ).pinned()
        MATCHES.upsert(
            batch, match_items(state_update.after, within), replacing=state_update.keys
        ).store()
        state_update.store()

    return start_merge_stream(
        "item_matching",
        extract_order_and_item_inserts(records),
        warehouse,
        merge_batch,
        every,
    )


def stream_items_join_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join item inserts to order inserts regardless of which arrives first, keeping unmatched items."""
    return process_available_records(spark, data_dir, output, start_item_matching).read(
        MATCHES.name
    )
