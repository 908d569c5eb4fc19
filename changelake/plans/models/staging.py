"""Staging views: the latest version of every row of the five source tables."""

from pyspark.sql import DataFrame, SparkSession

from changelake.operators.latest import latest_state
from changelake.sources.dataset import read_table
from changelake.tables import (
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    SourceTable,
)


def build_staging_view(
    log: DataFrame, table: SourceTable, apply_deletes: bool = False
) -> DataFrame:
    """Return the latest row per primary key in the source schema. Keep deleted rows unless ``apply_deletes`` is set."""
    return latest_state(log, table.key, apply_deletes).select(*table.columns)


def read_staging_view(
    spark: SparkSession, data_dir: str, table: SourceTable
) -> DataFrame:
    """Build a table's staging view from its change log in ``data_dir``."""
    return build_staging_view(read_table(spark, data_dir, table.log), table)


def publish_view(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Register the table's staging view as a temporary SQL view and return it."""
    view = read_staging_view(spark, data_dir, table)
    view.createOrReplaceTempView(table.view)
    return view


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every user."""
    return publish_view(spark, data_dir, USERS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every product, with its current price."""
    return publish_view(spark, data_dir, PRODUCTS)


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stock level of every product."""
    return publish_view(spark, data_dir, INVENTORY)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every order, including deleted orders."""
    return publish_view(spark, data_dir, ORDERS)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every order item."""
    return publish_view(spark, data_dir, ORDER_ITEMS)


def stg_orders_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every order still in the source table, i.e. whose latest change is not a delete."""
    return build_staging_view(
        read_table(spark, data_dir, ORDERS.log), ORDERS, apply_deletes=True
    )
