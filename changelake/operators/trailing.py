"""Rolling aggregates over trailing windows of calendar days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, lit, sequence


def aggregate_trailing_days(
    daily_df: DataFrame, day: str, length: int, **measures: Column
) -> DataFrame:
    """Compute ``measures`` over the ``length``-day window ending on each ``day`` present in the input.

    Measures can reference ``age``, the number of days from a row to the end of the window. Each row is
    exploded into every window that contains it, so the input should already be aggregated by day.
    """
    return (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(length - 1))))
        .groupBy(date_add(day, "age").alias(day))
        .agg(
            F.min("age").alias("__youngest"),
            *[measure.alias(name) for name, measure in measures.items()]
        )
        .filter("__youngest = 0")
        .drop("__youngest")
    )
