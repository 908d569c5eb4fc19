"""Reconcile stock levels with sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when, zeroifnull

from changelake.functions.money import sum_or_zero
from changelake.functions.per_table import union_all
from changelake.functions.times import from_millis
from changelake.operators.as_of import as_of_join
from changelake.operators.latest import earliest_per_key, live
from changelake.operators.streaks import find_streaks
from changelake.operators.timeline import Timeline, transform_timelines, last_known
from changelake.plans.models.staging import build_staging_view
from changelake.session import materialize
from changelake.sources.dataset import read_table
from changelake.tables import INVENTORY, ORDER_ITEMS, VERSION_ORDER_COLUMNS


def _filter_valid_changes(change_log: DataFrame) -> DataFrame:
    return live(change_log).dropna(subset=["product_id", "quantity", "__ts_ms"])


def build_stock_movements(inventory_log: DataFrame, items_log: DataFrame) -> DataFrame:
    """Return each product's stock levels and sales from its first logged level onward, with a running ``balance``.

    An increase in the logged level counts as a restock. The balance is opening stock plus restocks
    minus sales, and may be negative.
    """
    levels = _filter_valid_changes(inventory_log).select(
        "product_id", *VERSION_ORDER_COLUMNS, col("quantity").alias("level")
    )
    first_versions = earliest_per_key(
        _filter_valid_changes(items_log).dropna(subset="order_item_id"),
        ["order_item_id"],
    )
    sales = first_versions.select(
        "product_id", *VERSION_ORDER_COLUMNS, col("quantity").alias("sold")
    )
    level = col("level")
    last_level = col("last_level")
    inflows = {
        "opening": when(last_level.isNull(), level),
        "restocked": when(level > last_level, level - last_level),
    }
    stock_delta = coalesce("opening", "restocked", -col("sold"), lit(0))

    def add_running_balance(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = timeline.earlier(df, last_known, last_level=level).filter(
            level.isNotNull() | last_level.isNotNull()
        )
        df = timeline.earlier(
            df.withColumns(inflows), F.sum, balance_before=stock_delta
        )
        return df.withColumn("balance", zeroifnull("balance_before") + stock_delta)

    size_hint = inventory_log.select("product_id").union(items_log.select("product_id"))
    # Stock level rows have a null "sold", so they sort before sales on ties.
    return transform_timelines(
        union_all([levels, sales]),
        ["product_id"],
        [*VERSION_ORDER_COLUMNS, "sold"],
        add_running_balance,
        size_hint,
    )


def replayed_stock(inventory_log: DataFrame, items_log: DataFrame) -> DataFrame:
    """Recompute each product's stock from sales and restocks, clamping it at zero after each sale.

    Clamping discards any shortfall. The total discarded equals the largest deficit that the unclamped
    balance reaches at a sale, so no row-by-row replay is needed.
    """
    min_balance = least(lit(0), F.min(when(col("sold").isNotNull(), col("balance"))))
    opening_stock = F.max("opening")
    units_restocked = sum_or_zero("restocked")
    units_sold = sum_or_zero("sold")
    last_level = F.max(
        when(col("level").isNotNull(), struct(*VERSION_ORDER_COLUMNS, "level"))
    )["level"]
    return (
        build_stock_movements(inventory_log, items_log)
        .groupBy("product_id")
        .agg(
            opening_stock.alias("opening_stock"),
            units_restocked.alias("units_restocked"),
            units_sold.alias("units_sold"),
            (opening_stock + units_restocked - units_sold - min_balance).alias(
                "replayed_stock"
            ),
            last_level.alias("logged_stock"),
        )
    )


def find_stockouts(inventory_log: DataFrame, items_log: DataFrame) -> DataFrame:
    """Return each product's stockout periods, with the units ordered during each period."""
    stockouts = materialize(
        find_streaks(
            _filter_valid_changes(inventory_log),
            ["product_id"],
            VERSION_ORDER_COLUMNS,
            col("quantity") <= 0,
        ).select(
            "product_id",
            col("first.__seq").alias("start_seq"),
            from_millis(col("first.__ts_ms")).alias("started_at"),
            from_millis(col("ended_by.__ts_ms")).alias("ended_at"),
        )
    )
    items = build_staging_view(items_log, ORDER_ITEMS).select(
        "order_item_id", "product_id", "created_at", "quantity"
    )
    size_hint = items_log.select("product_id").union(stockouts.select("product_id"))
    units_ordered = (
        as_of_join(
            items,
            stockouts,
            ["product_id"],
            "created_at",
            ["started_at", "start_seq"],
            sized_by=size_hint,
        )
        .filter("ended_at is null or created_at < ended_at")
        .groupBy("product_id", "start_seq")
        .agg(F.sum("quantity").alias("units_ordered"))
    )
    return stockouts.join(units_ordered, ["product_id", "start_seq"], "left").fillna(
        0, "units_ordered"
    )


def stock_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each product's stock from sales and restocks for comparison with the logged level."""
    return replayed_stock(
        read_table(spark, data_dir, INVENTORY.log),
        read_table(spark, data_dir, ORDER_ITEMS.log),
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a product was out of stock, with the units ordered during each."""
    return find_stockouts(
        read_table(spark, data_dir, INVENTORY.log),
        read_table(spark, data_dir, ORDER_ITEMS.log),
    )
