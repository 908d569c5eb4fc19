"""Point-in-time snapshots of orders and inventory."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lead, lit, struct, when

from changelake.functions.money import to_money_decimal, sum_or_zero
from changelake.functions.times import explode_date_range, epoch_millis, to_micros
from changelake.operators.latest import latest_state, live
from changelake.operators.periods import end_of_day_periods
from changelake.sources.dataset import open_output, read_table
from changelake.tables import INVENTORY, OPEN_STATUSES, ORDERS, STATUSES, SourceTable

STOCK_SNAPSHOTS = "inventory_daily_snapshot"


def get_table_as_of(log: DataFrame, table: SourceTable, as_of: datetime) -> DataFrame:
    """Reconstruct the source table at time ``as_of``, regardless of when its changes were loaded."""
    changes = log.filter(
        col(table.key).isNotNull() & (col("__ts_ms") <= epoch_millis(as_of))
    )
    return latest_state(changes, table.key, apply_deletes=True).select(*table.columns)


def compute_order_milestones(orders_log: DataFrame) -> DataFrame:
    """Return the time each order first reached each status. Statuses missing from the log are null."""

    def first_reached_at(status: str) -> Column:
        return F.min(when(col("status") == status, col("updated_at"))).alias(
            f"{status.lower()}_at"
        )

    return (
        live(orders_log)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min("created_at").alias("created_at"),
            *[first_reached_at(status) for status in STATUSES[1:]],
        )
        .withColumn(
            "seconds_to_deliver",
            (to_micros(col("delivered_at")) - to_micros(col("created_at"))) / 1e6,
        )
    )


def compute_open_order_backlog(orders_log: DataFrame) -> DataFrame:
    """Return the count and value of open orders at the end of each day, by status.

    Each period emits a +1 delta at its start and a -1 delta at its end. Deltas are aggregated by day
    before computing running totals, so the cost per order does not depend on how long it stays open.
    """
    deltas = array(
        struct(col("from_day").alias("day"), lit(1).alias("sign")),
        struct(col("until_day").alias("day"), lit(-1).alias("sign")),
    )
    daily_deltas = (
        end_of_day_periods(orders_log, "order_id")
        .filter(col("status").isin(*OPEN_STATUSES))
        .select("status", "total_amount", inline(deltas))
        .groupBy("status", "day")
        .agg(
            F.sum("sign").alias("orders"),
            sum_or_zero(to_money_decimal("total_amount") * col("sign")).alias("amount"),
        )
    )
    status_window = Window.partitionBy("status").orderBy("day")
    window_columns = {
        "order_count": F.sum("orders").over(status_window),
        "open_amount": F.sum("amount").over(status_window).cast("double"),
        "next_move": lead("day").over(status_window),
    }
    return (
        daily_deltas.withColumns(window_columns)
        .filter("order_count > 0")
        .withColumn("snapshot_date", explode_date_range(col("day"), col("next_move")))
        .select("snapshot_date", "status", "order_count", "open_amount")
    )


def build_daily_stock_snapshots(inventory_log: DataFrame) -> DataFrame:
    """Return each product's end-of-day stock. Days without a change are forward-filled and flagged as ``carried``."""
    return (
        end_of_day_periods(inventory_log, "product_id")
        .withColumn(
            "snapshot_date", explode_date_range(col("from_day"), col("until_day"))
        )
        .selectExpr(
            "product_id",
            "snapshot_date",
            "quantity",
            "snapshot_date > from_day as carried",
        )
    )


def orders_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 3, 1)
) -> DataFrame:
    """Reconstruct the orders table as of a point in time."""
    return get_table_as_of(read_table(spark, data_dir, ORDERS.log), ORDERS, moment)


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when each order reached each status, and how long its delivery took."""
    return compute_order_milestones(read_table(spark, data_dir, ORDERS.log))


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of open orders at the end of each day, by status."""
    return compute_open_order_backlog(read_table(spark, data_dir, ORDERS.log))


def inventory_daily_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each product's end-of-day stock to a table partitioned by date."""
    snapshots = build_daily_stock_snapshots(
        read_table(spark, data_dir, INVENTORY.log)
    ).hint("rebalance", "snapshot_date")
    return open_output(spark, output).replace(
        STOCK_SNAPSHOTS, snapshots, partition_by=["snapshot_date"]
    )
