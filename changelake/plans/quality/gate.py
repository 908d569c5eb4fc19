"""Quality gate that checks the latency SLA and data test results at the end of every batch run."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_set,
    desc,
    format_string,
    lit,
    rint,
    sort_array,
    struct,
    when,
)

from changelake.errors import QualityGateError
from changelake.functions.times import utc_now
from changelake.plans.ingest.latency import LATENCY_LIMIT_SECONDS, exceeds_latency_limit
from changelake.plans.quality.results import parse_results
from changelake.session import map_in_parallel, create_local_df
from changelake.sources.dataset import open_warehouse
from changelake.sources.warehouse import Warehouse
from changelake.tables import LATENCY_LOG, SOURCE_TABLES, TEST_RUNS, TIMESTAMP_TYPE

logger = logging.getLogger(__name__)

CHECK_LOG = "check_log"
LATENCY_CHECK = "latency_sla"
TESTS_CHECK = "data_tests"
PASSED, FAILED = "PASS", "FAIL"
UNREADABLE_RESULTS = "the results file is missing or unreadable"
CHECK_RESULT_SCHEMA = f"check_name string, status string, judged_run_ts {TIMESTAMP_TYPE}, offenders string, worst_seconds bigint, detail string"


class CheckResult(NamedTuple):
    """The outcome of one check, as a row of the check log."""

    check_name: str
    status: str
    judged_run_ts: datetime | None = None
    offenders: str = ""
    worst_seconds: int | None = None
    detail: str = ""


def round_max_latency() -> Column:
    return rint("max_latency_seconds").cast("bigint")


def collect_late_tables(limit_seconds: float) -> Column:
    """Aggregate the tables over the latency limit in load order, each with a ``delay`` label like ``orders(742s)``."""
    table_names = [table.name for table in SOURCE_TABLES]
    load_order = array_position(
        array_append(lit(table_names), col("table_name")), col("table_name")
    )
    delay = format_string("%s(%ds)", "table_name", round_max_latency()).alias("delay")
    return sort_array(
        collect_set(
            when(
                exceeds_latency_limit(limit_seconds),
                struct(load_order, "table_name", delay),
            )
        )
    )


def check_latency(
    latency_log: DataFrame, limit_seconds: float = LATENCY_LIMIT_SECONDS
) -> CheckResult:
    """Check the latency of the latest load. Idle runs log nothing, so an SLA breach persists until new data arrives."""
    max_latency = F.max(round_max_latency()).alias("worst")
    runs = latency_log.groupBy("run_ts").agg(
        collect_late_tables(limit_seconds).alias("late"), max_latency
    )
    run = runs.orderBy(desc("run_ts")).first()
    if run is None:
        return CheckResult(
            LATENCY_CHECK, PASSED, detail="no change has been loaded yet"
        )
    late_tables = ", ".join(sorted(table.table_name for table in run.late))
    delays = ", ".join(table.delay for table in run.late)
    summary = (
        f"over the limit of {limit_seconds:g} s: {delays}"
        if delays
        else f"all within {limit_seconds:g} s"
    )
    detail = f"{summary}; the longest wait was {run.worst} s"
    return CheckResult(
        LATENCY_CHECK,
        FAILED if run.late else PASSED,
        run.run_ts,
        late_tables,
        run.worst,
        detail,
    )


def check_data_tests(test_runs: DataFrame) -> CheckResult:
    """Check the latest results file. Fail if it is missing or unreadable, as there is no evidence the tests ran."""
    run = parse_results(test_runs.orderBy(desc("run_ts")).limit(1)).first()
    if run is None:
        return CheckResult(TESTS_CHECK, FAILED, detail="the data tests have never run")
    if not run.readable:
        return CheckResult(TESTS_CHECK, FAILED, run.run_ts, detail=UNREADABLE_RESULTS)
    if run.failed:
        detail = f"{len(run.failed)} failed: {', '.join(run.failed)}"
        return CheckResult(
            TESTS_CHECK,
            FAILED,
            run.run_ts,
            ", ".join(sorted(run.failed)),
            detail=detail,
        )
    return CheckResult(
        TESTS_CHECK, PASSED, run.run_ts, detail=f"none of {len(run.results)} failed"
    )


def run_gate(
    warehouse: Warehouse, limit_seconds: float = LATENCY_LIMIT_SECONDS
) -> list[CheckResult]:
    """Run both checks and append their results to the check log. A check that raises is recorded as failed."""
    checks: dict[str, Callable[[], CheckResult]] = {
        LATENCY_CHECK: lambda: check_latency(
            warehouse.read(LATENCY_LOG), limit_seconds
        ),
        TESTS_CHECK: lambda: check_data_tests(warehouse.read(TEST_RUNS)),
    }

    def run_check(name: str) -> CheckResult:
        try:
            return checks[name]()
        except Exception as error:
            logger.exception("check %s could not run", name)
            return CheckResult(
                name, FAILED, detail=f"the check could not run: {type(error).__name__}"
            )

    checked_at = utc_now()
    results = map_in_parallel(warehouse.spark, run_check, checks)
    for result in results:
        logger.info("%s: %s, %s", result.check_name, result.status, result.detail)
    log_rows = [(checked_at, *result) for result in results]
    warehouse.append(
        CHECK_LOG,
        create_local_df(
            warehouse.spark,
            log_rows,
            f"checked_at {TIMESTAMP_TYPE}, {CHECK_RESULT_SCHEMA}",
        ),
    )
    return results


def raise_on_failed_checks(results: Sequence[CheckResult]) -> None:
    """Raise an error listing any failed checks, so that the scheduler can alert on it."""
    if failures := [
        f"{result.check_name}: {result.detail}"
        for result in results
        if result.status == FAILED
    ]:
        raise QualityGateError("; ".join(failures))


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit_seconds: float = LATENCY_LIMIT_SECONDS,
) -> DataFrame:
    """Check the latest run's latency and data tests, then log and return both results."""
    warehouse = open_warehouse(spark, data_dir, output, LATENCY_LOG, TEST_RUNS)
    return create_local_df(
        spark, run_gate(warehouse, limit_seconds), CHECK_RESULT_SCHEMA
    )
