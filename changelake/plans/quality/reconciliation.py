"""Reconciliation reports that explain discrepancies between independently captured tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from changelake.functions.envelope import to_change_rows
from changelake.functions.money import to_money_decimal, item_amount, sum_or_zero
from changelake.functions.times import next_interval_boundary, time_literal
from changelake.operators.latest import live
from changelake.operators.lookup import lookup_join
from changelake.plans.ingest.latency import RUN_INTERVAL
from changelake.plans.models.staging import read_staging_view
from changelake.sources.dataset import read_lake, read_table
from changelake.sources.lake import lake_events
from changelake.tables import (
    INGEST_LOG,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    SourceTable,
)


def with_visible_at(
    log: DataFrame, loaded_at: datetime, pending: DataFrame, table: SourceTable
) -> DataFrame:
    """Return changes with ``visible_at``: ``loaded_at`` for log rows, or the next scheduled run for pending files."""
    next_run = next_interval_boundary(col("uploaded_at"), RUN_INTERVAL).alias(
        "visible_at"
    )
    pending_changes = to_change_rows(lake_events(pending, [table]), table, next_run)
    return pending_changes.unionByName(
        log.withColumn("visible_at", time_literal(loaded_at)).select(
            *pending_changes.columns
        )
    )


def find_orphan_periods(
    items: DataFrame, orders: DataFrame, grace_period: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Return items visible before their order, flagged ``lasting`` unless the order arrived within ``grace_period``."""
    keys = ["order_item_id", "order_id"]
    item_arrivals = (
        live(items)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("visible_at").alias("orphan_from"))
    )
    order_arrivals = (
        live(orders).groupBy("order_id").agg(F.min("visible_at").alias("healed_at"))
    )
    orphaned_at = col("orphan_from")
    resolved_at = col("healed_at")
    return (
        lookup_join(item_arrivals, order_arrivals, "order_id", "left")
        .filter(resolved_at.isNull() | (resolved_at > orphaned_at))
        .select(
            *keys,
            orphaned_at,
            resolved_at,
            (
                resolved_at.isNull() | (resolved_at > orphaned_at + lit(grace_period))
            ).alias("lasting")
        )
    )


def classify_revenue(
    users: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate counts and revenue by match status, counting each order and item exactly once.

    The daily mart sums all ``order_revenue``, the customer mart excludes the ``unknown_user`` bucket,
    and the product mart sums ``known_product_revenue``.
    """
    known_products = products.select("product_id", lit(True).alias("known_product"))
    known_users = users.select("user_id", lit(True).alias("known_user"))
    item_totals = (
        lookup_join(items, known_products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.sum(item_amount()).alias("amount"),
            F.sum(when(col("known_product"), item_amount())).alias("known_amount"),
        )
    )
    known_orders = lookup_join(orders, known_users, "user_id", "left").withColumn(
        "known_order", lit(True)
    )
    bucket = (
        when(isnull("known_order"), "unknown_order")
        .when(isnull("known_user"), "unknown_user")
        .when(isnull("items"), "no_items")
        .otherwise("matched")
    )
    return (
        known_orders.join(item_totals, "order_id", "full")
        .groupBy(bucket.alias("bucket"))
        .agg(
            count("known_order").alias("order_count"),
            sum_or_zero("items").alias("item_count"),
            sum_or_zero(to_money_decimal("total_amount"))
            .cast("double")
            .alias("order_revenue"),
            sum_or_zero("amount").cast("double").alias("item_revenue"),
            sum_or_zero("known_amount").cast("double").alias("known_product_revenue"),
        )
    )


def orphan_heal_times(
    spark: SparkSession, data_dir: str, logs_loaded_at: datetime = datetime(2026, 3, 30)
) -> DataFrame:
    """Distinguish items that arrived one batch before their order from persistent orphans."""
    lake = read_lake(spark, data_dir)
    ingest_log = read_table(spark, data_dir, INGEST_LOG)

    def read_changes(table: SourceTable) -> DataFrame:
        log = read_table(spark, data_dir, table.log)
        return with_visible_at(
            log, logs_loaded_at, lake.pending(ingest_log, [table]), table
        )

    return find_orphan_periods(read_changes(ORDER_ITEMS), read_changes(ORDERS))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why the three marts report different revenue."""
    return classify_revenue(
        *[
            read_staging_view(spark, data_dir, table)
            for table in (USERS, PRODUCTS, ORDERS, ORDER_ITEMS)
        ]
    )
