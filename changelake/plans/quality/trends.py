"""Test result and latency trends across runs, used to distinguish transient from persistent failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, size, when

from changelake.functions.money import sum_or_zero
from changelake.operators.as_of import as_of_join
from changelake.operators.streaks import find_streaks
from changelake.plans.ingest.latency import LATENCY_LIMIT_SECONDS, exceeds_latency_limit
from changelake.plans.quality.gate import FAILED, PASSED
from changelake.plans.quality.results import (
    extract_data_test_results,
    is_failure,
    parse_results,
)
from changelake.sources.dataset import read_table
from changelake.tables import LATENCY_LOG, TEST_RUNS


def compute_failure_trend(test_runs: DataFrame) -> DataFrame:
    """Compute the run count, failed runs, violating rows and failure rate per day and test."""
    failed = is_failure(col("status"))
    return (
        extract_data_test_results(test_runs)
        .groupBy(col("run_ts").cast("date").alias("run_date"), "unique_id")
        .agg(
            count("*").alias("run_count"),
            count_if(failed).alias("failed_runs"),
            sum_or_zero(when(failed, col("failures"))).alias("violating_rows"),
        )
        .withColumn("failure_rate", col("failed_runs") / col("run_count"))
    )


def find_persistent_failures(test_runs: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find streaks of at least ``min_runs`` failures per test. Runs that omit the test do not end a streak."""
    streaks = find_streaks(
        extract_data_test_results(test_runs),
        ["unique_id"],
        ["run_ts"],
        is_failure(col("status")),
        run_count=count("*"),
        max_failures=F.max("failures"),
    )
    return streaks.filter(col("run_count") >= min_runs).select(
        "unique_id",
        *_run_range_columns(),
        "run_count",
        "max_failures",
        col("ended_by.run_ts").alias("healed_at")
    )


def find_breach_episodes(
    latency_log: DataFrame, limit_seconds: float = LATENCY_LIMIT_SECONDS
) -> DataFrame:
    """Find streaks of runs in which a table exceeded the latency limit. Its idle runs do not end a streak."""
    aggs = {
        "run_count": count("*"),
        "event_count": F.sum("event_count"),
        "worst_seconds": F.max("max_latency_seconds"),
    }
    streaks = find_streaks(
        latency_log,
        ["table_name"],
        ["run_ts"],
        exceeds_latency_limit(limit_seconds),
        **aggs
    )
    return streaks.select(
        "table_name",
        *_run_range_columns(),
        *aggs,
        col("ended_by.run_ts").alias("recovered_at")
    )


def reconstruct_gate_results(
    latency_log: DataFrame,
    test_runs: DataFrame,
    limit_seconds: float = LATENCY_LIMIT_SECONDS,
) -> DataFrame:
    """Reconstruct each run's quality gate result. An idle run uses the latency of the latest preceding load."""
    any_late = bool_or(exceeds_latency_limit(limit_seconds)).alias("late")
    loads = latency_log.groupBy(col("run_ts").alias("judged_run_ts")).agg(any_late)
    runs = parse_results(test_runs).select(
        "run_ts", "readable", size("failed").cast("bigint").alias("failed_tests")
    )
    latency_passed = ~col("late").eqNullSafe(True)
    tests_passed = col("readable") & (col("failed_tests") == 0)
    return as_of_join(
        runs, loads, on=[], at="run_ts", version_order=["judged_run_ts"]
    ).select(
        "run_ts",
        "judged_run_ts",
        when(latency_passed, PASSED).otherwise(FAILED).alias("latency_status"),
        "failed_tests",
        when(tests_passed, PASSED).otherwise(FAILED).alias("tests_status"),
        (latency_passed & tests_passed).alias("gate_passed"),
    )


def _run_range_columns() -> list[Column]:
    return [
        col("first.run_ts").alias("first_run_ts"),
        col("last.run_ts").alias("last_run_ts"),
    ]


def dq_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily failure rate of every data test."""
    return compute_failure_trend(read_table(spark, data_dir, TEST_RUNS))


def dq_persisting_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests that failed in consecutive runs, excluding transient failures resolved by the next batch."""
    return find_persistent_failures(read_table(spark, data_dir, TEST_RUNS))


def sla_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group latency SLA breaches into incidents per table, with their peak latency and recovery time."""
    return find_breach_episodes(read_table(spark, data_dir, LATENCY_LOG))


def gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the quality gate result for every past run."""
    return reconstruct_gate_results(
        read_table(spark, data_dir, LATENCY_LOG), read_table(spark, data_dir, TEST_RUNS)
    )
