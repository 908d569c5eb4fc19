"""Predict which customers will make a repeat purchase within four weeks."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from changelake.functions.times import micros, time_literal, to_micros
from changelake.plans.models.staging import read_staging_view
from changelake.session import materialize
from changelake.tables import ORDERS

HORIZON = timedelta(days=28)
FEATURES = ("activity", "silence")
REGULARISATION = 0.01


def build_buyer_features(orders: DataFrame, cutoffs: list[datetime]) -> DataFrame:
    """Build point-in-time features and the ``ordered_again`` label for users who ordered before each cutoff.

    ``activity`` is the log-scaled order count, exponentially decayed with a four-week half-life.
    ``silence`` is the log-scaled number of days since the user's last order.
    """
    age = to_micros(col("cutoff")) - to_micros(col("created_at"))
    horizon_micros = micros(HORIZON)
    day_micros = micros(timedelta(days=1))
    prior_order_age = when(col("age") > 0, col("age"))
    return (
        orders.dropna(subset=["user_id", "created_at"])
        .withColumn("cutoff", explode(array(*map(time_literal, cutoffs))))
        .withColumn("age", age)
        .groupBy("user_id", "cutoff")
        .agg(
            count_if(prior_order_age <= horizon_micros).alias("recent_orders"),
            bool_or(col("age").between(1 - horizon_micros, 0)).alias("ordered_again"),
            log1p(F.sum(F.pow(0.5, prior_order_age / horizon_micros))).alias(
                "activity"
            ),
            log1p(F.min(prior_order_age) / day_micros).alias("silence"),
        )
        .dropna(subset="silence")
    )


def fit_probability_model(labeled_df: DataFrame) -> Column:
    """Fit a logistic regression and return a probability column, or the smoothed base rate if a class is missing."""
    total_count, positive_count = labeled_df.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    training_df = labeled_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION).fit(training_df)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    ]
    log_odds = sum(terms, lit(model.intercept))
    return 1 / (1 + exp(-log_odds))


def predict_repeat_purchases(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each existing buyer's probability of ordering in the four weeks from ``cutoff``, and the actual outcome.

    The model is trained on a snapshot from four weeks earlier, so all training labels are known at ``cutoff``.
    """
    snapshots = materialize(build_buyer_features(orders, [cutoff - HORIZON, cutoff]))
    is_latest = col("cutoff") == time_literal(cutoff)
    probability = fit_probability_model(snapshots.filter(~is_latest))
    return snapshots.filter(is_latest).select(
        "user_id", "recent_orders", "ordered_again", probability.alias("probability")
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 3, 2)
) -> DataFrame:
    """Predict which customers will order again within four weeks of ``cutoff``."""
    return predict_repeat_purchases(read_staging_view(spark, data_dir, ORDERS), cutoff)
