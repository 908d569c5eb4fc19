"""Ingestion latency: the time between a change's capture and the run that loads it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from changelake.functions.times import next_interval_boundary, to_micros
from changelake.operators.quantiles import summarize_distribution
from changelake.session import materialize
from changelake.sources.dataset import read_lake
from changelake.sources.lake import lake_events

# Batch runs start every five minutes. The limit is twice that, so a single missed run does not trigger an alert.
RUN_INTERVAL = timedelta(minutes=5)
LATENCY_LIMIT_SECONDS = 600

PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
PERCENTILE_ACCURACY = 2000


def exceeds_latency_limit(limit_seconds: float = LATENCY_LIMIT_SECONDS) -> Column:
    """Return whether a latency log row's maximum latency is strictly greater than the limit."""
    return col("max_latency_seconds") > limit_seconds


def compute_latency_stats(events: DataFrame, one_run: bool = False) -> DataFrame:
    """Aggregate events into latency log rows by ``run_ts`` and ``table_name``, skipping events with a null ``ts_ms``.

    Set ``one_run`` for a single run's events to reduce shuffling. They are then read twice, first eagerly: cache them.
    """
    latencies = events.select(
        "run_ts", "table_name", _latency_micros("run_ts").alias("micros")
    )
    # Latencies within a run differ by whole milliseconds, so a ten-minute bin has at most 600,000 distinct values.
    stats = summarize_distribution(
        latencies,
        ["run_ts", "table_name"],
        "micros",
        percent=95,
        bin_width=600_000_000,
        few_groups=one_run,
    )
    return stats.select(
        "run_ts",
        "table_name",
        col("count").alias("event_count"),
        (col("mean") / 1e6).alias("avg_latency_seconds"),
        (col("max") / 1e6).alias("max_latency_seconds"),
        (col("percentile") / 1e6).alias("p95_latency_seconds"),
    )


def simulate_scheduled_latency(
    events: DataFrame,
    interval: timedelta = RUN_INTERVAL,
    limit_seconds: float = LATENCY_LIMIT_SECONDS,
) -> DataFrame:
    """Simulate the latency log, assuming each file is loaded by the first scheduled run after its upload."""
    scheduled_events = events.select(
        next_interval_boundary(col("uploaded_at"), interval).alias("run_ts"),
        "table_name",
        "ts_ms",
    )
    return compute_latency_stats(materialize(scheduled_events)).withColumn(
        "breach", exceeds_latency_limit(limit_seconds)
    )


def estimate_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate latency percentiles for two hops: ``capture`` (commit to capture), ``landing`` (capture to upload)."""
    latencies = events.select(
        "table_name",
        ((col("ts_ms") - col("commit_ms")) / 1e3).alias("capture"),
        (_latency_micros("uploaded_at") / 1e6).alias("landing"),
    ).unpivot("table_name", ["capture", "landing"], "hop", "seconds")
    stats = (
        latencies.dropna(subset="seconds")
        .groupBy("table_name", "hop")
        .agg(
            count("*").alias("event_count"),
            percentile_approx(
                "seconds", list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("values"),
        )
    )
    return stats.withColumns(
        {name: col("values")[index] for index, name in enumerate(PERCENTILES)}
    ).drop("values")


def _latency_micros(timestamp_col: str) -> Column:
    """Return the microseconds from an event's capture to ``timestamp_col``."""
    return to_micros(col(timestamp_col)) - col("ts_ms") * 1000


def latency_by_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latency log from the lake's upload times, and flag runs that exceed the limit."""
    return simulate_scheduled_latency(lake_events(read_lake(spark, data_dir).objects()))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per table and hop, to distinguish slow capture from slow landing."""
    return estimate_latency_percentiles(
        lake_events(read_lake(spark, data_dir).objects())
    )
