"""Compute how much reported revenue comes from orders that fail a data test, using only catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from changelake.errors import DataTestError
from changelake.functions.money import to_money_decimal
from changelake.functions.per_table import union_all
from changelake.operators.lookup import lookup_join, null_safe_join
from changelake.plans.models.build import ModelBuild
from changelake.plans.models.catalog import MART, STAGING, VIOLATIONS, publish
from changelake.plans.models.marts import DAILY_SALES
from changelake.plans.quality.results import ERROR
from changelake.plans.quality.suite import run_suite
from changelake.sources.dataset import LOGS, open_warehouse
from changelake.tables import ORDERS

# Violation tables that identify failing orders, either by order id or by status.
FAILURES_BY_ORDER = (
    "dq_not_null_stg_orders_order_id",
    "dq_relationships_stg_orders_user_id",
    "dq_relationships_stg_order_items_product_id",
    "dq_assert_order_total_matches_items_stg_orders_total_amount",
)
FAILURES_BY_STATUS = "dq_accepted_values_stg_orders_status"


def revenue_at_risk(spark: SparkSession, prefix: str) -> DataFrame:
    """Return each day of the published daily mart with the count and revenue of failing orders, each counted once."""

    def read_catalog_table(layer: str, name: str) -> DataFrame:
        return spark.table(f"{prefix}_{layer}.{name}")

    failing_ids = union_all(
        read_catalog_table(VIOLATIONS, name).select("order_id")
        for name in FAILURES_BY_ORDER
    )
    failing_ids = failing_ids.distinct().withColumn("is_named", lit(True))
    invalid_statuses = read_catalog_table(VIOLATIONS, FAILURES_BY_STATUS).select(
        "status", lit(True).alias("has_bad_status")
    )
    orders = null_safe_join(
        read_catalog_table(STAGING, ORDERS.view), failing_ids, ["order_id"], "left"
    )
    at_risk = (
        lookup_join(orders, invalid_statuses, "status", "left")
        .filter("is_named or has_bad_status")
        .groupBy(col("created_at").cast("date").alias("order_date"))
        .agg(
            count("*").alias("failing_orders"),
            F.sum(to_money_decimal("total_amount"))
            .cast("double")
            .alias("revenue_at_risk"),
        )
    )
    daily_sales = read_catalog_table(MART, DAILY_SALES).select(
        "order_date", "order_count", "revenue"
    )
    return null_safe_join(daily_sales, at_risk, ["order_date"], "left").fillna(0)


def publish_revenue_at_risk(
    spark: SparkSession, data_dir: str, output: str | None = None, prefix: str = "main"
) -> DataFrame:
    """Publish staging views, marts and violation tables to the catalog, and return the daily revenue at risk."""
    warehouse = open_warehouse(spark, data_dir, output, *LOGS)
    with ModelBuild(warehouse) as build:
        results = run_suite(warehouse, build.run().require_complete().models)
    if errored_tests := [
        test.name for test, result in results.items() if result.status == ERROR
    ]:
        raise DataTestError(
            f"nothing was published, as these tests could not run: {', '.join(errored_tests)}"
        )
    publish(warehouse, prefix)
    return revenue_at_risk(spark, prefix)
