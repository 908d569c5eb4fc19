"""Compare each job with its SQL definition on sample data, edge-case data with hot keys, and empty input."""

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from changelake.definitions import definition_files
from changelake.jobs import all_jobs
from changelake.operators.timeline import HOT_KEY_ROWS_CONF
from tests.support import (
    SMALL_HOT_KEY_ROWS,
    assert_matches_definition,
    get_physical_plan,
    recorded_writes,
)

# Jobs whose SQL definition has a different name and omits a column with no fixed expected value.
JOBS_WITH_PARTIAL_SQL_DEFINITION = {
    "land_topics_to_lake": ("landed_records", "dt"),
    "quality_gate": ("gate_verdicts", "detail"),
    "gate_alerts": ("alert_offenders", "message"),
}
JOBS_WITH_SQL_DEFINITION = [
    name
    for name in all_jobs()
    if name in definition_files() or name in JOBS_WITH_PARTIAL_SQL_DEFINITION
]
JOBS_WITHOUT_SQL_DEFINITION = [
    name for name in all_jobs() if name not in JOBS_WITH_SQL_DEFINITION
]
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def compare(spark, data_dir, name):
    definition, *ignored_columns = JOBS_WITH_PARTIAL_SQL_DEFINITION.get(name, (name,))
    # Use a unique prefix because the datasets are tested concurrently in a shared catalog.
    options = (
        {"prefix": f"shop_{uuid.uuid4().hex}"}
        if name == "publish_revenue_at_risk"
        else {}
    )
    result_df = all_jobs()[name](spark, data_dir, **options)
    assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(result_df))
    assert_matches_definition(result_df.drop(*ignored_columns), data_dir, definition)


@pytest.fixture(scope="module")
def writes():
    with recorded_writes() as recorded:
        yield recorded


@pytest.fixture(scope="module")
def comparisons(request, writes, spark, shop_dir, odd_dir, empty_dir):
    """Run the comparisons for all selected tests concurrently, since one small job leaves most cores idle."""
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_ROWS_CONF, SMALL_HOT_KEY_ROWS)
    datasets = {
        "sample": (spark, shop_dir),
        "odd": (hot_key_session, odd_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["shop"]): pool.submit(
            compare, *datasets[case["shop"]], case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(comparisons, name, shop):
    comparisons[name, shop].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL_DEFINITION)
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert all_jobs()[name](spark, empty_dir).collect() == []


def test_recorded_write_plans_have_no_unscalable_operators(spark, shop_dir, writes):
    all_jobs()["fct_product_sales"](spark, shop_dir)
    assert any("Join" in plan for _, plan in writes)
    assert not [plan for _, plan in writes if re.search(UNSCALABLE_OPERATORS, plan)]
