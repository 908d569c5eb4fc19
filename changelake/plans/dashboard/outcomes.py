"""Order outcome metrics. These break out the cancelled and deleted orders that the marts continue to count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from changelake.functions.money import to_money_decimal, sum_or_zero
from changelake.functions.times import week_start
from changelake.operators.latest import live
from changelake.sources.dataset import read_table
from changelake.tables import CANCELLED, ORDERS, STATUS_FLOW, VERSION_ORDER_COLUMNS


def compute_net_sales(orders_log: DataFrame) -> DataFrame:
    """Split the daily mart's gross revenue into deleted, cancelled (but not deleted) and net revenue."""
    version = struct(*VERSION_ORDER_COLUMNS)
    non_deleted_row = when(
        ~col("__deleted"),
        struct(*VERSION_ORDER_COLUMNS, "created_at", "status", "total_amount"),
    )
    is_deleted = col("deleted")
    is_cancelled = col("shown.status").eqNullSafe(CANCELLED)

    def sum_revenue(condition: Column) -> Column:
        return sum_or_zero(
            when(condition, to_money_decimal("shown.total_amount"))
        ).cast("double")

    return (
        orders_log.groupBy("order_id")
        .agg(
            F.max(non_deleted_row).alias("shown"),
            max_by("__deleted", version).alias("deleted"),
        )
        .filter("shown is not null")
        .groupBy(col("shown.created_at").cast("date").alias("order_date"))
        .agg(
            sum_revenue(lit(True)).alias("gross_revenue"),
            sum_revenue(is_deleted).alias("deleted_revenue"),
            sum_revenue(~is_deleted & is_cancelled).alias("cancelled_revenue"),
            sum_revenue(~is_deleted & ~is_cancelled).alias("net_revenue"),
        )
    )


def build_weekly_funnel(orders_log: DataFrame) -> DataFrame:
    """Count the orders that reached each funnel stage, and those ever cancelled, by order week.

    An order with a later status also counts toward earlier stages, since those changes may predate the log.
    """
    stage_index = array_position(lit(list(STATUS_FLOW)), col("status"))
    later_stages = list(enumerate(STATUS_FLOW, start=1))[1:]
    return (
        live(orders_log)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            week_start(F.min("created_at")).alias("week_start"),
            F.max(stage_index).alias("furthest"),
            bool_or(col("status") == CANCELLED).alias("was_cancelled"),
        )
        .groupBy("week_start")
        .agg(
            count("*").alias("placed"),
            *[
                count_if(col("furthest") >= index).alias(status.lower())
                for index, status in later_stages
            ],
            count_if("was_cancelled").alias("cancelled"),
        )
        .withColumn("delivery_rate", col("delivered") / col("placed"))
    )


def net_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with and without the cancelled and deleted orders included in the mart."""
    return compute_net_sales(read_table(spark, data_dir, ORDERS.log))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's orders that were paid, shipped, delivered or cancelled."""
    return build_weekly_funnel(read_table(spark, data_dir, ORDERS.log))
