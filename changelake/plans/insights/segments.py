"""Customer segmentation by recency, frequency and lifetime value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    date_diff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from changelake.functions.money import to_money_decimal, sum_or_zero
from changelake.plans.models.staging import read_staging_view
from changelake.session import map_in_parallel, materialize
from changelake.tables import ORDERS

RFM_FEATURES = ("recency_days", "order_rows", "lifetime_value")
SEEDS = (1, 2, 3)
CONVERGENCE_TOLERANCE = 0.02


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute each buyer's recency (in days, relative to the latest order overall), order count and total spend."""
    buyers = materialize(
        orders.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id")
        .agg(
            F.max("created_at").cast("date").alias("last_day"),
            F.count("*").alias("order_rows"),
            sum_or_zero(to_money_decimal("total_amount"))
            .cast("double")
            .alias("lifetime_value"),
        )
    )
    as_of_date = buyers.agg(F.max("last_day")).scalar()
    return buyers.withColumn("recency_days", date_diff(as_of_date, "last_day")).select(
        "user_id", *RFM_FEATURES
    )


def assign_segments(customers: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment`` by running k-means on the standardised log RFM features, keeping the best of several seeds.

    Segments are numbered from 0 by descending lifetime value, so their meaning is stable across runs.
    """
    log_cols = [log1p(greatest(F.col(name), lit(0))) for name in RFM_FEATURES]
    means, stds = customers.agg(
        array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if not any(stds):
        return customers.withColumn("segment", lit(0))
    scaled_cols = [
        (col - mean) / std if std else lit(0.0)
        for col, mean, std in zip(log_cols, means, stds)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled_cols)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=CONVERGENCE_TOLERANCE).fit(
            features_df
        )

    best_model = min(
        map_in_parallel(customers.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    centroid_values = [
        centroid[RFM_FEATURES.index("lifetime_value")]
        for centroid in best_model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(centroid_values)), key=centroid_values.__getitem__, reverse=True
    )
    segment = (array_position(lit(ranked_clusters), F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster customers into segments by recency, frequency and lifetime value."""
    return assign_segments(
        compute_rfm_features(read_staging_view(spark, data_dir, ORDERS)), count
    )
