"""Order audits: status transitions must be valid, and an order's total must equal the sum of its items."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit

from changelake.functions.money import item_amount
from changelake.operators.latest import live
from changelake.operators.timeline import with_lag_values
from changelake.plans.models.staging import read_staging_view
from changelake.sources.dataset import read_table
from changelake.tables import (
    CANCELLED,
    OPEN_STATUSES,
    ORDER_ITEMS,
    ORDERS,
    STATUS_FLOW,
    VERSION_ORDER_COLUMNS,
)

# An order can advance one status at a time, or be cancelled before delivery.
ALLOWED_TRANSITIONS = (
    *pairwise(STATUS_FLOW),
    *[(status, CANCELLED) for status in OPEN_STATUSES],
)


def find_invalid_transitions(orders_log: DataFrame) -> DataFrame:
    """Return invalid status transitions. Any initial status is accepted, since the log may start at any stage."""
    status_events = (
        live(orders_log)
        .dropna(subset=["order_id", "status", "__ts_ms"])
        .withColumnRenamed("status", "to_status")
    )
    is_allowed = array("from_status", "to_status").isin(
        *[lit(list(transition)) for transition in ALLOWED_TRANSITIONS]
    )
    return (
        with_lag_values(
            status_events,
            ["order_id"],
            VERSION_ORDER_COLUMNS,
            from_status=col("to_status"),
        )
        .filter((col("from_status") != col("to_status")) & ~is_allowed)
        .select("__seq", "order_id", "__ts_ms", "from_status", "to_status")
    )


def aggregate_items_by_order(items: DataFrame) -> DataFrame:
    """Compute item count, distinct products, units and amount per order ID, including orphaned items."""
    return (
        items.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("product_id").alias("product_count"),
            F.sum("quantity").alias("units"),
            F.sum(item_amount()).cast("double").alias("items_total"),
        )
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order items into totals per order."""
    return aggregate_items_by_order(read_staging_view(spark, data_dir, ORDER_ITEMS))


def audit_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order status transitions that skip a step, move backward or leave the allowed flow."""
    return find_invalid_transitions(read_table(spark, data_dir, ORDERS.log))
