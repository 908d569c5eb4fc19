"""Refresh daily sales incrementally from batches of order changes, avoiding a full rebuild from the change log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from changelake.functions.money import to_money_decimal, sum_or_zero
from changelake.functions.times import epoch_millis
from changelake.operators.latest import live
from changelake.operators.merge import (
    Batch,
    KeyedTable,
    Update,
    day_range_partition_expr,
    id_range_partition_expr,
    next_batch,
)
from changelake.plans.models.marts import DAILY_SALES, with_average_order_value
from changelake.session import cached, materialize, run_in_parallel
from changelake.sources.dataset import open_output, read_table
from changelake.tables import ORDERS, VERSION_ORDER_COLUMNS

# Each order's current contribution to the mart, stored so it can be retracted when a newer version arrives.
ORDER_CONTRIBUTIONS = KeyedTable(
    "order_shares", ("order_id",), id_range_partition_expr("order_id")
)
DAILY_TOTALS = KeyedTable(
    "daily_totals", ("order_date",), day_range_partition_expr("order_date")
)
DAILY_MART = KeyedTable(DAILY_SALES, DAILY_TOTALS.keys, DAILY_TOTALS.split_by)
DAILY_REFRESH = "daily_refresh"


def apply_order_changes(
    batch: Batch, changes: DataFrame, order: Sequence[str] = VERSION_ORDER_COLUMNS
) -> Update:
    """Upsert the days affected by ``changes`` into the stored mart, and delete days left without orders.

    Changes that are not newer than the stored version have no effect, so late or replayed batches are safe.
    """
    versions = live(changes).selectExpr(
        "order_id", "date(created_at) as order_date", "total_amount", *order
    )
    contributions_update = ORDER_CONTRIBUTIONS.keep_latest(
        batch, versions, order
    ).pinned()
    sign = col("sign")
    deltas = (
        contributions_update.moves("order_date", "total_amount")
        .groupBy("order_date")
        .agg(
            F.sum(sign).alias("row_count"),
            sum_or_zero(when(col("order_id").isNotNull(), sign)).alias("order_count"),
            sum_or_zero(when(col("total_amount").isNotNull(), sign)).alias(
                "amount_count"
            ),
            sum_or_zero(to_money_decimal("total_amount") * sign.cast("int")).alias(
                "revenue"
            ),
        )
    )
    with cached(deltas):
        totals_update = DAILY_TOTALS.add(batch, deltas).pinned()
    mart_update = DAILY_MART.upsert(
        batch, as_daily_sales(totals_update.after), replacing=totals_update.reach
    )
    # Write contributions last: until then, a retry affects the same days and completes either write if it is missing.
    run_in_parallel(batch.warehouse.spark, mart_update.store, totals_update.store)
    contributions_update.store()
    return totals_update


def as_daily_sales(totals: DataFrame) -> DataFrame:
    """Convert running totals to daily sales mart rows that match a full rebuild."""
    revenue = when(col("amount_count") > 0, col("revenue"))
    return with_average_order_value(
        totals.filter("row_count > 0").withColumn("revenue", revenue)
    )


def find_changed_days(totals_update: Update) -> DataFrame:
    """Return the old and new values for days whose order count or revenue changed in a refresh."""
    is_old = col("sign") < 0
    is_new = col("sign") > 0
    return (
        totals_update.signed()
        .groupBy("order_date")
        .agg(
            sum_or_zero(when(is_old, col("order_count"))).alias("old_order_count"),
            sum_or_zero(when(is_new, col("order_count"))).alias("new_order_count"),
            sum_or_zero(when(is_old, col("revenue"))).alias("old_revenue"),
            sum_or_zero(when(is_new, col("revenue"))).alias("new_revenue"),
        )
        .filter("old_order_count <> new_order_count or old_revenue <> new_revenue")
        .withColumns(
            {name: col(name).cast("double") for name in ("old_revenue", "new_revenue")}
        )
    )


def refresh_daily_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    new_since: datetime = datetime(2026, 3, 23),
) -> DataFrame:
    """Refresh stored daily sales with changes at or after ``new_since``, and report the days that changed.

    On the first run, the mart is bootstrapped from the changes before that time.
    """
    change_log = read_table(spark, data_dir, ORDERS.log)
    is_new = col("__ts_ms") >= epoch_millis(new_since)
    warehouse = open_output(spark, output)
    if not warehouse.progress(DAILY_REFRESH):
        for table in (DAILY_MART, DAILY_TOTALS, ORDER_CONTRIBUTIONS):
            warehouse.set_aside(table.name)
        with next_batch(warehouse, DAILY_REFRESH) as batch:
            apply_order_changes(
                batch, change_log.filter(~is_new | col("__ts_ms").isNull())
            )
    with next_batch(warehouse, DAILY_REFRESH) as batch:
        return materialize(
            find_changed_days(apply_order_changes(batch, change_log.filter(is_new)))
        )
