"""Outbox of quality gate alerts, to be consumed by an email or chat notifier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    inline,
    lit,
    size,
    struct,
    when,
)

from changelake.operators.as_of import as_of_join
from changelake.plans.ingest.latency import LATENCY_LIMIT_SECONDS
from changelake.plans.quality.gate import (
    LATENCY_CHECK,
    TESTS_CHECK,
    UNREADABLE_RESULTS,
    collect_late_tables,
)
from changelake.plans.quality.results import parse_results
from changelake.sources.dataset import open_output, read_table
from changelake.tables import LATENCY_LOG, TEST_RUNS, TIMESTAMP_TYPE

OUTBOX = "alert_outbox"
ALERT_SCHEMA = (
    f"run_ts {TIMESTAMP_TYPE}, check_name string, offenders string, message string"
)


def build_alerts(
    latency_log: DataFrame,
    test_runs: DataFrame,
    limit_seconds: float = LATENCY_LIMIT_SECONDS,
) -> DataFrame:
    """Build one alert per run and failed check. Idle runs repeat the latency alert of the last run that loaded data."""
    loads = latency_log.groupBy(col("run_ts").alias("loaded_at")).agg(
        collect_late_tables(limit_seconds).alias("late")
    )
    results = parse_results(test_runs).drop("results")
    runs = as_of_join(results, loads, on=[], at="run_ts", version_order=["loaded_at"])

    def build_alert(check_name: str, offenders: Column, description: str) -> Column:
        message = concat(lit(f"{check_name}: {description}"), offenders)
        return struct(
            lit(check_name).alias("check_name"),
            offenders.alias("offenders"),
            message.alias("message"),
        )

    late_tables = array_join("late.delay", ", ")
    failed_tests = array_join("failed", ", ")
    alerts = array(
        when(
            late_tables != "",
            build_alert(
                LATENCY_CHECK, late_tables, f"over the limit of {limit_seconds:g} s: "
            ),
        ),
        when(size("failed") > 0, build_alert(TESTS_CHECK, failed_tests, "failed: ")),
        when(~col("readable"), build_alert(TESTS_CHECK, lit(""), UNREADABLE_RESULTS)),
    )
    return runs.select("run_ts", inline(array_compact(alerts)))


def gate_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit_seconds: float = LATENCY_LIMIT_SECONDS,
) -> DataFrame:
    """Append an alert for each failed check not already in the outbox, and return the outbox."""
    warehouse = open_output(spark, output)
    alerts = build_alerts(
        read_table(spark, data_dir, LATENCY_LOG),
        read_table(spark, data_dir, TEST_RUNS),
        limit_seconds,
    )
    warehouse.append(
        OUTBOX,
        alerts.join(
            warehouse.read(OUTBOX, ALERT_SCHEMA), ["run_ts", "check_name"], "left_anti"
        ),
    )
    return warehouse.read(OUTBOX, ALERT_SCHEMA)
