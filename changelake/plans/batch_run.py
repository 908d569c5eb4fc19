"""Batch pipeline scheduled every five minutes: ingest, build, test, export and quality gate."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from changelake.errors import BuildError
from changelake.functions.times import utc_now
from changelake.plans.ingest.latency import LATENCY_LIMIT_SECONDS
from changelake.plans.ingest.load import ingest
from changelake.plans.models.build import ModelBuild
from changelake.plans.models.catalog import publish
from changelake.plans.models.export import EXPORTS, export_marts
from changelake.plans.models.marts import DAILY_SALES
from changelake.plans.models.refresh import refresh_sales_marts
from changelake.plans.quality.gate import raise_on_failed_checks, run_gate
from changelake.plans.quality.results import Result, store_results
from changelake.plans.quality.suite import require_passed, run_suite
from changelake.session import create_local_df
from changelake.sources.dataset import LOGS, open_warehouse, read_lake
from changelake.sources.lake import Lake
from changelake.sources.warehouse import Warehouse
from changelake.tables import INGEST_LOG, TIMESTAMP_TYPE

logger = logging.getLogger(__name__)

STAGE_LOG = "stage_log"
STAGE_SCHEMA = f"run_ts {TIMESTAMP_TYPE}, stage string, status string, seconds double, detail string"
SUCCEEDED = "success"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a batch run.

    ``export_dir`` defaults to a directory in the warehouse. If ``catalog_prefix`` is set, the run ends by
    publishing its tables to the Spark catalog. A crashed run holds the lock until ``time_limit`` expires.
    An ``incremental`` run only refreshes the two sales marts, and its quality gate uses the data test
    results from the last full run.
    """

    strict: bool = False
    latency_limit_seconds: float = LATENCY_LIMIT_SECONDS
    export_dir: str | None = None
    catalog_prefix: str | None = None
    time_limit: timedelta = timedelta(hours=2)
    incremental: bool = False


class StageResult(NamedTuple):
    """The outcome of one pipeline stage, stored as a row in the stage log."""

    name: str
    status: str
    seconds: float = 0.0
    detail: str = ""


@dataclass
class RunReport:
    """The stage results recorded for a run, in execution order."""

    run_ts: datetime
    stages: list[StageResult] = field(default_factory=list)

    @property
    def statuses(self) -> dict[str, str]:
        return {stage.name: stage.status for stage in self.stages}

    @property
    def succeeded(self) -> bool:
        return all(stage.status == SUCCEEDED for stage in self.stages)

    def run(
        self, name: str, stage_fn: Callable[[], object], always: bool = False
    ) -> None:
        """Run a stage and record its result. Skip it after an earlier failure unless ``always`` is set."""
        if not (always or self.succeeded):
            self.stages.append(StageResult(name, SKIPPED))
            return
        start_time = time.monotonic()
        try:
            stage_fn()
        except Exception as error:
            logger.error("stage %s failed: %s", name, error)
            self.stages.append(
                StageResult(
                    name,
                    FAILED,
                    time.monotonic() - start_time,
                    f"{type(error).__name__}: {error}",
                )
            )
        else:
            self.stages.append(
                StageResult(name, SUCCEEDED, time.monotonic() - start_time)
            )


def run_batch(
    lake: Lake,
    warehouse: Warehouse,
    settings: RunSettings | None = None,
    run_ts: datetime | None = None,
) -> RunReport:
    """Run the stages in order under an exclusive warehouse lock and log each result.

    Stages after a failure are skipped, so only tested marts are exported. The quality gate always runs
    so that every run records its check results. Publishing, if configured, also always runs.
    """
    settings, spark = settings or RunSettings(), warehouse.spark
    report = RunReport(run_ts or utc_now())
    export_dir = settings.export_dir or warehouse.folder / EXPORTS
    with warehouse.exclusive(settings.time_limit), ModelBuild(warehouse) as build:
        report.run(
            "ingest", lambda: ingest(lake, warehouse, report.run_ts, settings.strict)
        )
        if settings.incremental:
            report.run("refresh", lambda: refresh_sales_marts(warehouse))
        else:
            report.run("build", lambda: _build_and_test(build, report.run_ts))
            report.run(
                "test",
                lambda: require_passed(
                    run_suite(warehouse, build.models, report.run_ts)
                ),
            )
            report.run("export", lambda: export_marts(spark, build.models, export_dir))
        report.run(
            "gate",
            lambda: raise_on_failed_checks(
                run_gate(warehouse, settings.latency_limit_seconds)
            ),
            always=True,
        )
        if settings.catalog_prefix:
            report.run(
                "publish",
                lambda: publish(warehouse, settings.catalog_prefix),
                always=True,
            )
        stage_log_df = create_local_df(
            spark, [(report.run_ts, *stage) for stage in report.stages], STAGE_SCHEMA
        )
        warehouse.append(STAGE_LOG, stage_log_df.coalesce(1))
    return report


def _build_and_test(build: ModelBuild, run_ts: datetime) -> None:
    """Build the models. On failure, store model statuses instead of test results so the gate reports failed models."""
    if build.run().missing:
        results = [
            Result(f"model.warehouse.{name}", status)
            for name, status in build.statuses.items()
        ]
        store_results(build.warehouse, run_ts, results)
    build.require_complete()


def scheduled_batch_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full batch pipeline and return the daily sales mart, even if the tests or quality gate failed."""
    warehouse = open_warehouse(spark, data_dir, output, INGEST_LOG, *LOGS)
    report = run_batch(read_lake(spark, data_dir), warehouse)
    if report.statuses["build"] != SUCCEEDED:
        raise BuildError(f"the run wrote no marts: {report.stages}")
    return warehouse.read(DAILY_SALES)
