"""Detect hot user and product keys in the change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    spark_partition_id,
)

from changelake.functions.per_table import union_all
from changelake.sources.dataset import read_table
from changelake.tables import INVENTORY, ORDER_ITEMS, ORDERS

MONITORED_COLUMNS = (
    (ORDERS, "user_id"),
    (ORDER_ITEMS, "product_id"),
    (INVENTORY, "product_id"),
)

# A sketch of this size overcounts by less than 0.2% of the rows. A 0.75% threshold therefore reports
# every value with at least 1% of the rows and none with less than 0.5%, giving at most 200 values.
MAX_TRACKED_VALUES = 2000
MIN_REPORTED_SHARE = 0.0075
MAX_REPORTED_KEYS = 200
MERGE_FAN_IN = 256


def find_heavy_hitters(df: DataFrame) -> DataFrame:
    """Find the most frequent values of ``key_value`` per ``source_column`` using a frequent-items sketch.

    Only sketches are shuffled. They are merged in two stages so that no task receives one from every input split.
    """
    sketch = expr(f"approx_top_k_accumulate(key_value, {MAX_TRACKED_VALUES})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})")
    sketches_df = (
        df.dropna(subset="key_value")
        .withColumn("sketch_group", floor(spark_partition_id() / MERGE_FAN_IN))
        .groupBy("source_column", "sketch_group")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("source_column")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
    )
    frequent_items = inline(
        expr(f"approx_top_k_estimate(sketch, {MAX_REPORTED_KEYS})")
    ).alias("key_value", "estimated_rows")
    return sketches_df.select("source_column", frequent_items, "total_rows").filter(
        col("estimated_rows") >= col("total_rows") * MIN_REPORTED_SHARE
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products that account for roughly 1% or more of a change log."""
    key_dfs = [
        read_table(spark, data_dir, table.log).select(
            lit(f"{table.log}.{column}").alias("source_column"),
            col(column).alias("key_value"),
        )
        for table, column in MONITORED_COLUMNS
    ]
    return find_heavy_hitters(union_all(key_dfs))
