"""Streaming jobs that maintain the product mart and stockout alerts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.per_table import union_all
from changelake.operators.lookup import lookup_join
from changelake.operators.merge import Batch, KeyedTable
from changelake.plans.models.product_totals import (
    PRODUCT_MART,
    PRODUCT_SOURCES,
    apply_product_changes,
)
from changelake.plans.models.staging import read_staging_view
from changelake.sources.dataset import open_output, stream_table
from changelake.sources.topics import parse_table_envelopes
from changelake.sources.warehouse import Warehouse
from changelake.streaming.runner import process_available_records, start_merge_stream
from changelake.tables import INVENTORY, PRODUCTS, SourceTable

# Partitioned by event day.
STOCKOUT_ALERTS = KeyedTable(
    "stockout_alerts", ("product_id", "ts_ms"), "ts_ms div 86400000"
)


def start_product_sales(
    logs: Mapping[SourceTable, DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Update the product mart incrementally from streams of the item, product and inventory change logs."""

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        items, products, inventory = (
            batch_df.filter(col("table_name") == table.name)
            for table in PRODUCT_SOURCES
        )
        apply_product_changes(batch, items, products, inventory)

    changes = union_all(
        logs[table].withColumn("table_name", lit(table.name))
        for table in PRODUCT_SOURCES
    )
    return start_merge_stream(
        "product_sales",
        changes.drop("created_at", "updated_at", "price", "__op"),
        warehouse,
        merge_batch,
        every,
    )


def find_stockout_events(records: DataFrame) -> DataFrame:
    """Return the inventory changes where a product's quantity dropped from positive to zero or below."""
    return (
        parse_table_envelopes(records, INVENTORY)
        .filter("before.quantity > 0 and after.quantity <= 0")
        .select("after.product_id", "ts_ms")
        .dropna()
    )


def start_stockout_alerts(
    records: DataFrame,
    warehouse: Warehouse,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Write one alert per stockout, enriched from ``products``, a static table of current products.

    Redelivered changes are deduplicated against the stored alerts, no matter how late they arrive.
    """
    product_details = products.select(
        "product_id", "sku", col("name").alias("product_name")
    )

    def insert_alerts(batch: Batch, batch_df: DataFrame) -> None:
        STOCKOUT_ALERTS.insert_new(
            batch,
            lookup_join(batch_df.distinct(), product_details, "product_id", "left"),
        ).store()

    return start_merge_stream(
        "stockout_alerts",
        find_stockout_events(records),
        warehouse,
        insert_alerts,
        every,
    )


def stream_product_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the product mart from three change logs that advance independently."""
    warehouse = open_output(spark, output)
    logs = {
        table: stream_table(spark, data_dir, table.log) for table in PRODUCT_SOURCES
    }
    start_product_sales(logs, warehouse).awaitTermination()
    return warehouse.read(PRODUCT_MART.name)


def stream_stockout_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert, with product details, each time a product goes out of stock."""
    start_job = partial(
        start_stockout_alerts, products=read_staging_view(spark, data_dir, PRODUCTS)
    )
    return process_available_records(spark, data_dir, output, start_job).read(
        STOCKOUT_ALERTS.name
    )
