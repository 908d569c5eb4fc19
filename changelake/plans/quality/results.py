"""Write and parse the results file that a build or test run produces for the quality gate.

The format is ``{"results": [{"unique_id": .., "status": .., "failures": ..}, ..]}``. Each run's file is also stored
as a row in the ``test_runs`` table, which the quality gate and the trend reports read.
"""

import json
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, when

from changelake.functions.strict_json import with_parsed_json
from changelake.session import create_local_df
from changelake.sources.warehouse import Warehouse
from changelake.tables import SCHEMAS, TEST_RUNS

PASS, FAIL, ERROR = "pass", "fail", "error"
TEST_ID_PREFIX = "test."
RESULTS_FILE = "results/latest.json"


class Result(NamedTuple):
    """The results file entry for a single test or model."""

    unique_id: str
    status: str
    failures: int | None = None


def store_results(
    warehouse: Warehouse, run_ts: datetime, results: Iterable[Result]
) -> None:
    content = {"results": [result._asdict() for result in results]}
    warehouse.append(
        TEST_RUNS,
        create_local_df(
            warehouse.spark, [(run_ts, json.dumps(content))], SCHEMAS[TEST_RUNS]
        ),
    )
    warehouse.folder.write_marker(RESULTS_FILE, content)


def is_failure(status: Column) -> Column:
    """Return whether the status is a failure or an error. Warnings and skipped tests do not fail a run."""
    return status.isin(FAIL, ERROR)


def parse_results(test_runs: DataFrame) -> DataFrame:
    """Parse each run's JSON into a ``readable`` flag, its ``results``, and the ids of the ``failed`` entries."""
    schema = "results array<struct<unique_id string, status string, failures bigint>>"
    readable = col("file.clean")
    results = coalesce(when(readable, col("file.value.results")), array())
    return with_parsed_json(test_runs, "file", col("results_json"), schema).select(
        "run_ts",
        readable.alias("readable"),
        results.alias("results"),
        F.filter(results, lambda result: is_failure(result["status"]))[
            "unique_id"
        ].alias("failed"),
    )


def extract_data_test_results(test_runs: DataFrame) -> DataFrame:
    """Return one row per run and reported data test, excluding model entries."""
    entries = parse_results(test_runs).select("run_ts", inline("results"))
    return entries.filter(col("unique_id").startswith(TEST_ID_PREFIX))
