"""Market basket analysis of products purchased in the same order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from changelake.operators.baskets import Baskets
from changelake.plans.models.staging import read_staging_view
from changelake.tables import ORDER_ITEMS


def find_copurchase_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that share at least two orders. ``lift`` is observed over expected co-occurrence."""
    baskets = Baskets(items, "order_id", "product_id")
    order_counts = baskets.items.select("item", "baskets")
    total_orders = baskets.members.agg(count_distinct("basket").cast("double")).scalar()
    lift = (
        col("pair_orders")
        * total_orders
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return (
        baskets.repeated_pairs()
        .toDF("product_a", "product_b", "pair_orders")
        .join(order_counts.toDF("product_a", "orders_a"), "product_a")
        .join(order_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def compute_product_centrality(
    items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each product's degree in the co-purchase graph and its PageRank, weighted by shared orders."""
    baskets = Baskets(items, "order_id", "product_id")
    centrality = baskets.neighbour_counts().join(
        baskets.page_rank(iterations, damping), "item"
    )
    return centrality.withColumnRenamed("item", "product_id")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List co-purchased product pairs with their order count and lift."""
    return find_copurchase_pairs(read_staging_view(spark, data_dir, ORDER_ITEMS))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return compute_product_centrality(read_staging_view(spark, data_dir, ORDER_ITEMS))
