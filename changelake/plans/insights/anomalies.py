"""Detect anomalies in each table's hourly change volume and latency against a weekly seasonal baseline.

The fixed latency limit only triggers once data is ten minutes stale, and cannot detect a table that stops
receiving changes. This module compares each hour with the median for the same hour and weekday in prior
weeks. Hours over the limit and long periods of inactivity are scored but excluded from the baseline, so
past incidents do not bias it.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log1p,
    percentile,
    pmod,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from changelake.functions.envelope import SNAPSHOT
from changelake.functions.per_table import union_source_tables, union_all
from changelake.functions.times import (
    floor_div,
    from_millis,
    micros,
    duration_millis,
    to_micros,
)
from changelake.plans.ingest.latency import (
    LATENCY_LIMIT_SECONDS,
    RUN_INTERVAL,
    exceeds_latency_limit,
)
from changelake.session import materialize
from changelake.sources.dataset import read_logs, read_table
from changelake.tables import LATENCY_LOG, SourceTable

HOUR = timedelta(hours=1)
VOLUME, LATENCY = "volume", "latency"

WEEK_HOURS = 7 * 24
BASELINE_WEEKS = 8
LONG_SILENCE_HOURS = 24
# With fewer samples for an hour and weekday, volume is not scored and latency falls back to the trailing week.
MIN_BASELINE_SAMPLES = 2
ANOMALY_THRESHOLD = 4.0
# Fraction of a normal distribution within one standard deviation. Estimating the spread at this quantile
# keeps it robust even if a quarter of all hours were incidents.
ONE_SIGMA_COVERAGE = 0.683


def compute_hourly_volume(logs: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Count changes per table and complete hour, including empty hours and excluding snapshot reads.

    ``level`` is a variance-stabilizing square root, so random noise is about 0.5 regardless of the count.
    """
    ts_ms = col("__ts_ms")
    hour_ms = duration_millis(HOUR)
    changes = union_source_tables(
        lambda table: logs[table].select("__op", ts_ms)
    ).filter(ts_ms.isNotNull() & ~col("__op").eqNullSafe(SNAPSHOT))
    counts = materialize(
        changes.groupBy("table_name", floor_div(ts_ms, hour_ms).alias("hour")).agg(
            count("*").alias("n"), F.max(ts_ms).alias("last_ms")
        )
    )
    # A table's first hour is incomplete. So is the last hour overall, unless the logs reach its final run interval.
    last_complete_hour = counts.agg(
        floor_div(F.max("last_ms") + duration_millis(RUN_INTERVAL), hour_ms) - 1
    ).scalar()
    hour_spine = (
        counts.groupBy("table_name")
        .agg((F.min("hour") + 1).alias("first"))
        .withColumn("last", last_complete_hour)
        .filter("first <= last")
        .select("table_name", explode(sequence("first", "last")).alias("hour"))
    )
    observed = zeroifnull("n").cast("double")
    return hour_spine.join(counts, ["table_name", "hour"], "left").withColumns(
        {
            "metric": lit(VOLUME),
            "observed": observed,
            "level": sqrt(observed + 3 / 8),
            "least_spread": lit(0.5),
        }
    )


def compute_hourly_latency(latency_log: DataFrame, limit_seconds: float) -> DataFrame:
    """Return the maximum p95 latency per table and hour. ``level`` is log-scaled to measure relative changes."""
    observed = F.max("p95_latency_seconds")
    return latency_log.groupBy(
        "table_name", floor_div(to_micros(col("run_ts")), micros(HOUR)).alias("hour")
    ).agg(
        lit(LATENCY).alias("metric"),
        observed.alias("observed"),
        log1p(greatest(observed, lit(0.0))).alias("level"),
        lit(0.05).alias("least_spread"),
        bool_or(exceeds_latency_limit(limit_seconds)).alias("over_limit"),
    )


def compute_anomaly_scores(
    hourly_metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each hour's ``expected`` value and its ``score``, a robust z-score against that baseline.

    Volume is flagged in both directions, latency only when high. An hour with insufficient history has no
    expected value and scores 0. Each window partition holds at most one row per hour.
    """
    hour = col("hour")
    is_volume = col("metric") == VOLUME
    score = col("score")
    asc_window = Window.partitionBy("table_name", "metric").orderBy("hour")
    desc_window = Window.partitionBy("table_name", "metric").orderBy(desc("hour"))
    trailing_week = asc_window.rangeBetween(-WEEK_HOURS, -1)
    seasonal_window = Window.partitionBy(
        "table_name", "metric", pmod(hour, lit(WEEK_HOURS))
    ).orderBy("hour")
    seasonal_window = seasonal_window.rangeBetween(-BASELINE_WEEKS * WEEK_HOURS, -1)

    active_hour = when(col("observed") != 0, hour)
    gap_start = coalesce(
        F.max(active_hour).over(asc_window) + 1, F.min(hour).over(asc_window)
    )
    gap_end = coalesce(
        F.min(active_hour).over(desc_window), F.max(hour).over(desc_window) + 1
    )
    is_healthy = ~col("over_limit") & ~(
        is_volume & (gap_end - gap_start >= LONG_SILENCE_HOURS)
    )

    def mask_unhealthy(col_name: str) -> Column:
        return when(col("healthy"), col(col_name))

    def compute_baseline(col_name: str) -> Column:
        median = percentile(mask_unhealthy(col_name), 0.5)
        return when(
            is_volume | col("seasoned"), median.over(seasonal_window)
        ).otherwise(median.over(trailing_week))

    spread = greatest(
        percentile(F.abs(mask_unhealthy("deviation")), ONE_SIGMA_COVERAGE).over(
            trailing_week
        ),
        "least_spread",
    )
    is_scorable = col("seasoned") | ~is_volume
    return (
        hourly_metrics.withColumn(
            "hour_start", from_millis(hour * duration_millis(HOUR))
        )
        .fillna(False, "over_limit")
        .repartition("table_name", "metric")
        .withColumn("healthy", is_healthy)
        .withColumn(
            "seasoned",
            count_if("healthy").over(seasonal_window) >= MIN_BASELINE_SAMPLES,
        )
        .withColumns(
            {
                "expected": when(is_scorable, compute_baseline("observed")),
                "deviation": col("level") - compute_baseline("level"),
            }
        )
        .withColumn("score", zeroifnull(when(is_scorable, col("deviation") / spread)))
        .select(
            *["table_name", "metric", "hour_start", "observed", "expected", "score"],
            (
                (score > threshold)
                | ((score < -threshold) & is_volume)
                | col("over_limit")
            ).alias("unusual"),
            "over_limit",
        )
    )


def detect_flow_anomalies(
    logs: Mapping[SourceTable, DataFrame],
    latency_log: DataFrame,
    limit_seconds: float = LATENCY_LIMIT_SECONDS,
) -> DataFrame:
    """Return anomaly scores for all hours. An hour that is ``unusual`` but not ``over_limit`` is an early warning."""
    return compute_anomaly_scores(
        union_all(
            [
                compute_hourly_volume(logs),
                compute_hourly_latency(latency_log, limit_seconds),
            ]
        )
    )


def change_flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a table's volume or latency deviates from its baseline for that hour and weekday."""
    return detect_flow_anomalies(
        read_logs(spark, data_dir), read_table(spark, data_dir, LATENCY_LOG)
    )
