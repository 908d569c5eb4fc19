"""Recommend products a customer has not bought yet, based on the purchases of similar customers.

Customers are clustered into communities by purchase history. A product's score for a customer is its
buyer count in their community, plus a fraction that increases with its overall buyer count. Global
best sellers therefore break ties and act as a fallback when the community has too few candidates.

Every purchase is used and every product can be recommended, yet the cost is linear in the number of
purchases, even for the guest account.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    sequence,
)

from changelake.functions.times import time_literal
from changelake.operators.communities import PRIOR_LINKS, bipartite_communities
from changelake.operators.latest import top_per_key
from changelake.operators.lookup import lookup_join
from changelake.operators.timeline import with_cumulative_offsets
from changelake.plans.models.staging import read_staging_view
from changelake.session import materialize
from changelake.tables import ORDER_ITEMS, ORDERS

PURCHASE_KEYS = ["user_id", "product_id"]
COMMUNITY_ITERATIONS = 4
GLOBAL_RANKING = "shop"
FIRST_PAGE_SIZE = 8
VALIDATION_WINDOW = timedelta(weeks=2)


def get_purchases_before(
    orders: DataFrame, items: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the distinct (user, product) pairs ordered before ``cutoff``."""
    prior_orders = (
        orders.filter(col("created_at") < time_literal(cutoff))
        .select("order_id", "user_id")
        .dropna()
    )
    return (
        lookup_join(
            items.select("order_id", "product_id").dropna(), prior_orders, "order_id"
        )
        .select(*PURCHASE_KEYS)
        .distinct()
    )


def build_product_rankings(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return per-community and global product rankings, keyed by ``chart``, with ``score`` and zero-based ``rank``."""
    global_scores = purchases.groupBy("product_id").agg(
        (1 - 1 / (1 + count("*"))).alias("score")
    )
    community_scores = (
        purchases.join(customers, "user_id").groupBy("chart", "product_id").count()
    )
    community_scores = (
        lookup_join(community_scores, global_scores, "product_id")
        .withColumn("score", col("count") + col("score"))
        .drop("count")
    )
    scores = community_scores.unionByName(
        global_scores.withColumn("chart", lit(GLOBAL_RANKING))
    )
    scores = materialize(scores.withColumn("falling_score", -col("score")))
    return with_cumulative_offsets(
        scores, ["chart"], ["falling_score", "product_id"], rank=lit(1)
    ).drop("falling_score")


def recommend(
    purchases: DataFrame, n: int, prior_links: float = PRIOR_LINKS
) -> DataFrame:
    """Return the top ``n`` products each user has not bought, or fewer if too few such products have been sold.

    For a user with ``b`` purchases, these are always within the top ``b + n`` of their community or global ranking.
    """
    purchases = materialize(purchases)
    communities = bipartite_communities(
        purchases, *PURCHASE_KEYS, COMMUNITY_ITERATIONS, prior_links
    )
    customers = communities.withColumn("chart", col("community").cast("string"))
    user_pages = (
        customers.withColumn("last_rank", col("degree") + n - 1)
        .withColumn("chart", explode(array("chart", lit(GLOBAL_RANKING))))
        .withColumn("page", explode(sequence(lit(0), _rank_to_page(col("last_rank")))))
    )
    rankings = build_product_rankings(purchases, customers).withColumn(
        "page", _rank_to_page(col("rank"))
    )
    candidates = (
        lookup_join(user_pages, rankings, ["chart", "page"])
        .filter("rank <= last_rank")
        .groupBy(*PURCHASE_KEYS)
        .agg(F.max("score").alias("score"))
        .join(purchases, PURCHASE_KEYS, "left_anti")
    )
    top_products = top_per_key(
        candidates, ["user_id"], [desc("score"), asc("product_id")], n, "place"
    )
    return top_products.select("user_id", "place", "product_id", "score")


def count_validation_hits(
    orders: DataFrame,
    items: DataFrame,
    cutoff: datetime,
    priors: Iterable[float],
    n: int = 5,
) -> dict[float, int]:
    """Count hits for each candidate ``prior_links`` value on a holdout of the two weeks before ``cutoff``."""
    train_purchases, all_purchases = (
        get_purchases_before(orders, items, end)
        for end in (cutoff - VALIDATION_WINDOW, cutoff)
    )
    return {
        prior: recommend(train_purchases, n, prior)
        .join(all_purchases, PURCHASE_KEYS, "left_semi")
        .count()
        for prior in priors
    }


def _rank_to_page(rank: Column) -> Column:
    """Map a rank to its page. Page sizes double, so a user joins few pages and at most about twice the ranks needed."""
    return floor(log2(rank / FIRST_PAGE_SIZE + 1))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 2),
    n: int = 5,
) -> DataFrame:
    """Recommend products that each customer has not bought yet, based on purchases before ``cutoff``."""
    orders = read_staging_view(spark, data_dir, ORDERS)
    items = read_staging_view(spark, data_dir, ORDER_ITEMS)
    return recommend(get_purchases_before(orders, items, cutoff), n)
