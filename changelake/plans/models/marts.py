"""The daily sales, product sales and customer marts. Orders of every status are included, even cancelled ones.

Facts are aggregated before being joined to dimensions, so a skewed key such as a best-selling product
or the guest account contributes only one row to each join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from changelake.functions.money import (
    average_rounded_to_cents,
    to_money_decimal,
    item_amount,
)
from changelake.plans.models.staging import read_staging_view
from changelake.sources.dataset import open_output
from changelake.tables import INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS, USERS

DAILY_SALES = "fct_daily_sales"
PRODUCT_SALES = "fct_product_sales"
USER_SUMMARY = "mart_user_purchase_summary"


def daily_sales(orders: DataFrame) -> DataFrame:
    """Compute daily orders, revenue and average order value. Staging is deduplicated, so a plain count suffices."""
    totals = orders.groupBy(col("created_at").cast("date").alias("order_date")).agg(
        count("order_id").alias("order_count"),
        F.sum(to_money_decimal("total_amount")).alias("revenue"),
    )
    return with_average_order_value(totals)


def with_average_order_value(totals: DataFrame) -> DataFrame:
    """Compute ``avg_order_value`` from exact decimal totals and select the daily sales mart's columns."""
    avg_order_value = average_rounded_to_cents("revenue", "order_count").alias(
        "avg_order_value"
    )
    return totals.select(
        "order_date", "order_count", col("revenue").cast("double"), avg_order_value
    )


def aggregate_product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order count, units sold and revenue for each product in ``products`` that has order items."""
    sales = items.groupBy("product_id").agg(
        count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum(item_amount()).cast("double").alias("revenue"),
    )
    return products.selectExpr(
        "product_id", "sku", "name as product_name", "category"
    ).join(sales, "product_id")


def product_sales(
    items: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Join ``aggregate_product_sales`` with current stock, which is null for products without an inventory row."""
    stock = inventory.select("product_id", col("quantity").alias("current_stock"))
    return aggregate_product_sales(items, products).join(stock, "product_id", "left")


def aggregate_orders_by_user(orders: DataFrame) -> DataFrame:
    """Compute order count, exact lifetime value and first and last order times per ``user_id``, even unknown ones."""
    return orders.groupBy("user_id").agg(
        count("order_id").alias("total_orders"),
        F.sum(to_money_decimal("total_amount")).alias("lifetime_value"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def user_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a purchase summary for every user, including those with no orders."""
    total_orders = coalesce("total_orders", lit(0))
    return users.join(aggregate_orders_by_user(orders), "user_id", "left").select(
        "user_id",
        "full_name",
        "email",
        total_orders.alias("total_orders"),
        coalesce(col("lifetime_value").cast("double"), lit(0.0)).alias(
            "lifetime_value"
        ),
        "first_order_at",
        "last_order_at",
        (total_orders > 1).alias("is_repeat_customer"),
    )


def fct_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the daily sales mart: orders, revenue and average order value per day."""
    return open_output(spark, output).replace(
        DAILY_SALES, daily_sales(read_staging_view(spark, data_dir, ORDERS))
    )


def fct_product_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the product mart: orders, units, revenue and current stock per product sold."""
    inputs = [
        read_staging_view(spark, data_dir, table)
        for table in (ORDER_ITEMS, PRODUCTS, INVENTORY)
    ]
    return open_output(spark, output).replace(PRODUCT_SALES, product_sales(*inputs))


def mart_user_purchase_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the customer mart: orders, lifetime value and repeat flag per user."""
    inputs = [read_staging_view(spark, data_dir, table) for table in (USERS, ORDERS)]
    return open_output(spark, output).replace(USER_SUMMARY, user_summary(*inputs))
