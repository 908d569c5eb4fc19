"""Tests for the data quality suite and the quality gate."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from changelake.errors import QualityGateError
from changelake.plans.quality.checks import find_mismatched_totals
from changelake.plans.quality.gate import (
    check_data_tests,
    check_latency,
    raise_on_failed_checks,
    run_gate,
)
from changelake.plans.quality.suite import (
    NOT_NULL,
    UNIQUE,
    accepted_values,
    refers_to,
    run_suite,
)
from changelake.session import create_local_df
from changelake.sources.warehouse import Warehouse
from changelake.tables import ORDER_ITEMS, ORDERS
from tests.support import NOON, make_dataframe, log, rows

EARLIER = NOON - timedelta(minutes=5)
DECLARED_CHECKS = {
    "things": {
        "id": [UNIQUE, NOT_NULL, refers_to("absent")],
        "colour": [accepted_values(["red"])],
    }
}


def things(spark, *records):
    return {"things": create_local_df(spark, records, "id bigint, colour string")}


def test_order_total_check_has_one_cent_tolerance(spark):
    totals = [0.28, 0.29, 0.3, 0.31, 0.32, None]
    orders_df = log(
        spark,
        ORDERS,
        *[{"order_id": n, "total_amount": total} for n, total in enumerate(totals)],
    )
    items_df = log(
        spark,
        ORDER_ITEMS,
        *[
            {"order_id": n, "quantity": 3, "unit_price": 0.1}
            for n in range(len(totals))
        ],
    )
    assert rows(find_mismatched_totals(orders_df, items_df)) == [
        (0, 0.28, 0.3),
        (4, 0.32, 0.3),
    ]


def test_suite_runs_all_checks_and_reports_execution_errors(spark, warehouse, output):
    results = run_suite(
        warehouse,
        things(spark, (1, "red"), (1, None), (None, "Red"), (None, "red")),
        NOON,
        DECLARED_CHECKS,
    )
    assert {test.rule.name: result[1:] for test, result in results.items()} == {
        "unique": ("fail", 1),
        "not_null": ("fail", 2),
        "relationships": ("error", None),
        "accepted_values": ("fail", 1),
    }
    assert rows(warehouse.read("dq_accepted_values_things_colour")) == [("Red", 1)]
    (results_file,) = Path(output, "results").glob("*.json")
    assert json.loads(results_file.read_text())["results"] == [
        result._asdict() for result in results.values()
    ]
    assert check_data_tests(warehouse.read("test_runs")).offenders.count("test.") == 4


def test_suite_overwrites_violations_from_previous_run(spark, warehouse):
    run_suite(warehouse, things(spark, (1, "blue")), EARLIER, DECLARED_CHECKS)
    run_suite(warehouse, things(spark, (1, "red")), NOON, DECLARED_CHECKS)
    assert warehouse.read("dq_accepted_values_things_colour").count() == 0
    assert warehouse.read("test_runs").count() == 2


@pytest.mark.parametrize(
    ("seconds", "limit", "status", "worst"),
    [
        (600.0, 600, "PASS", 600),
        (600.001, 600, "FAIL", 600),
        (600.5, 700, "PASS", 600),
        (601.5, 600, "FAIL", 602),
    ],
)
def test_latency_sla_applies_only_to_latest_load(spark, seconds, limit, status, worst):
    latencies = {EARLIER: 9e3, NOON: seconds}
    entries = [
        {"run_ts": ts, "table_name": "orders", "max_latency_seconds": latency}
        for ts, latency in latencies.items()
    ]
    result = check_latency(make_dataframe(spark, "latency_log", entries), limit)
    assert (result.status, result.judged_run_ts, result.worst_seconds) == (
        status,
        NOON,
        worst,
    )


def test_alert_reports_latency_for_each_table_over_sla(spark):
    latencies = {"users": 700.4, "orders": 61_200.0, "products": 30.0}
    entries = [
        {"run_ts": NOON, "table_name": name, "max_latency_seconds": latency}
        for name, latency in latencies.items()
    ]
    with pytest.raises(
        QualityGateError, match=r"600 s: users\(700s\), orders\(61200s\);"
    ):
        raise_on_failed_checks(
            [check_latency(make_dataframe(spark, "latency_log", entries))]
        )


# The truncated and concatenated JSON documents are synthetic test data.
@pytest.mark.parametrize(
    ("text", "status"),
    [
        (None, "FAIL"),
        ('{"results": [', "FAIL"),
        ("{}{}", "FAIL"),
        ("{}", "PASS"),
        ('{"results": [{"unique_id": "test.a", "status": "warn"}]}', "PASS"),
        ('{"results": [{"unique_id": "model.a", "status": "error"}]}', "FAIL"),
    ],
)
def test_results_file_must_be_valid_json_without_failures(spark, text, status):
    runs = [
        {"run_ts": EARLIER, "results_json": None},
        {"run_ts": NOON, "results_json": text},
    ]
    assert check_data_tests(make_dataframe(spark, "test_runs", runs)).status == status


def test_gate_logs_both_results_even_if_a_check_raises(spark, output, tmp_path):
    warehouse = Warehouse(
        spark, output, existing={"latency_log": [str(tmp_path / "missing")]}
    )
    run_gate(warehouse)
    with pytest.raises(
        QualityGateError,
        match="latency_sla: .*could not run.*; data_tests: .*never run",
    ):
        raise_on_failed_checks(run_gate(warehouse))
    assert rows(warehouse.read("check_log").groupBy("checked_at").count(), "count") == [
        (2,),
        (2,),
    ]
