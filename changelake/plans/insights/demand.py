"""Forecast each product's daily demand for the coming week.

A forecast is the product's level multiplied by a store-wide weekday seasonality factor. The level is an
exponentially weighted mean of the product's weekly sales. The decay factor is tuned by backtesting
each candidate on the most recent weeks, forecasting each week from the weeks before it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_diff,
    greatest,
    lit,
    pmod,
    posexplode,
    when,
)

from changelake.functions.money import sum_or_zero
from changelake.functions.times import floor_div
from changelake.plans.models.staging import read_staging_view
from changelake.session import materialize
from changelake.tables import ORDER_ITEMS

DAYS_PER_WEEK = 7
BASELINE_WEEKS = 4
VALIDATION_WEEKS = 3
# Candidate values for the weight of each week relative to the following week.
DECAY_FACTORS = (0.5, 0.65, 0.8, 0.9)
# Additive smoothing: units added to every weekday to keep seasonality factors near 1 at low sales volumes.
WEEKDAY_PRIOR_UNITS = 100


def aggregate_daily_units(items: DataFrame, start: date) -> DataFrame:
    """Sum units per product and day through the forecast week, which is ``week`` 0 and starts on ``weekday`` 0."""
    day_offset = date_diff(col("created_at").cast("date"), lit(start))
    return (
        items.dropna(subset=["product_id", "quantity"])
        .filter(day_offset < DAYS_PER_WEEK)
        .groupBy(
            "product_id",
            floor_div(day_offset, DAYS_PER_WEEK).alias("week"),
            pmod(day_offset, lit(DAYS_PER_WEEK)).alias("weekday"),
        )
        .agg(F.sum("quantity").alias("units"))
    )


def estimate_weekly_level(week: int, first_week: int, decay: float) -> Column:
    """Build an aggregate estimating a product's units in ``week`` from all prior weeks, including zero-sales weeks."""
    weight = F.pow(lit(decay), week - 1 - col("week"))
    total_weight = (1 - decay ** (week - first_week)) / (1 - decay)
    return sum_or_zero(when(col("week") < week, col("units") * weight)) / total_weight


def _sum_units_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("units")))


def tune_decay_factor(history: DataFrame, first_week: int) -> float:
    """Pick from ``DECAY_FACTORS`` by lowest squared validation error; use the largest if history is too short."""
    validation_weeks = range(max(first_week + 1, -VALIDATION_WEEKS), 0)
    if not validation_weeks:
        return max(DECAY_FACTORS)

    actuals = {week: _sum_units_where(col("week") == week) for week in validation_weeks}

    def sum_squared_errors(decay: float) -> Column:
        return sum(
            (estimate_weekly_level(week, first_week, decay) - actuals[week]) ** 2
            for week in validation_weeks
        )

    product_errors = history.groupBy("product_id").agg(
        array(*map(sum_squared_errors, DECAY_FACTORS)).alias("errors")
    )
    total_errors = product_errors.agg(
        *[F.sum(col("errors")[i]) for i in range(len(DECAY_FACTORS))]
    ).first()
    return min(zip(total_errors, DECAY_FACTORS))[1]


def forecast_week(items: DataFrame, start: date) -> DataFrame:
    """Return the daily forecast, four-week mean and actuals for the week from ``start``, per product sold before it."""
    daily_units = materialize(aggregate_daily_units(items, start))
    week, weekday = col("week"), col("weekday")
    history = daily_units.filter(week < 0)
    units_per_weekday = [_sum_units_where(weekday == i) for i in range(DAYS_PER_WEEK)]
    first_week, *volumes = history.agg(
        coalesce(F.min(week), lit(-1)), *units_per_weekday
    ).first()
    volumes = [max(volume, 0) + WEEKDAY_PRIOR_UNITS for volume in volumes]
    weekday_shares = lit([volume / sum(volumes) for volume in volumes])
    return (
        daily_units.groupBy("product_id")
        .agg(
            F.min(week).alias("first_sold"),
            array(
                *[
                    _sum_units_where((week == 0) & (weekday == i))
                    for i in range(DAYS_PER_WEEK)
                ]
            ).alias("actuals"),
            (
                _sum_units_where(week.between(-BASELINE_WEEKS, -1))
                / (BASELINE_WEEKS * DAYS_PER_WEEK)
            ).alias("baseline_units"),
            greatest(
                estimate_weekly_level(
                    0, first_week, tune_decay_factor(history, first_week)
                ),
                lit(0.0),
            ).alias("level"),
        )
        .filter("first_sold < 0")
        .select("*", posexplode("actuals").alias("weekday", "actual_units"))
        .select(
            "product_id",
            date_add(lit(start), weekday).alias("forecast_date"),
            "actual_units",
            "baseline_units",
            (col("level") * weekday_shares[weekday]).alias("forecast_units"),
        )
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 3, 16)
) -> DataFrame:
    """Forecast each product's daily units for the week beginning at ``start``, for replenishment planning."""
    return forecast_week(read_staging_view(spark, data_dir, ORDER_ITEMS), start)
