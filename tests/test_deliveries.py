"""Tests for downstream outputs: alerts, order documents and export diffs."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from changelake.errors import QualityGateError
from changelake.plans.models.export_diff import diff_mart_exports, diff_rows
from changelake.plans.models.order_documents import export_order_documents
from changelake.plans.quality.alerts import gate_alerts
from changelake.plans.quality.gate import (
    CheckResult,
    raise_on_failed_checks,
    quality_gate,
)
from changelake.session import create_local_df
from tests.support import (
    NOON,
    append_table_file,
    make_change_log_rows,
    rows,
    write_data_dir,
)

ORDER_ITEM = {
    "order_item_id": 1,
    "order_id": 1,
    "product_id": 1,
    "quantity": 3,
    "unit_price": 0.1,
}


def test_outbox_alerts_are_deduplicated_and_match_gate_failures(
    spark, tmp_path, output
):
    latencies = {"coupons": 900.0, "orders": 742.5, "users": 700.001, "products": 700.0}
    idle_run_ts = NOON + timedelta(minutes=5)
    results = [
        {"unique_id": "test.b", "status": "fail"},
        {"unique_id": "model.a", "status": "error"},
    ]
    data_dir = write_data_dir(
        tmp_path / "data",
        latency_log=[
            {"run_ts": NOON, "table_name": name, "max_latency_seconds": latency}
            for name, latency in latencies.items()
        ],
        test_runs=[
            {"run_ts": NOON},
            {"run_ts": idle_run_ts, "results_json": json.dumps({"results": results})},
        ],
    )
    sla_breaches = "users(700s), orders(742s), coupons(900s)"
    failed_nodes = "test.b, model.a"
    gate_alerts(spark, data_dir, output, 700)
    alerts = rows(gate_alerts(spark, data_dir, output, 700))
    assert [alert[::2] for alert in alerts] == [
        (NOON, ""),
        (NOON, sla_breaches),
        (idle_run_ts, failed_nodes),
        (idle_run_ts, sla_breaches),
    ]
    assert alerts[-1][-1] == f"latency_sla: over the limit of 700 s: {sla_breaches}"
    with pytest.raises(QualityGateError) as exc_info:
        raise_on_failed_checks(
            [
                CheckResult(*row)
                for row in quality_gate(spark, data_dir, output, 700).collect()
            ]
        )
    assert sla_breaches in str(exc_info.value) and failed_nodes in str(exc_info.value)


def test_held_back_order_is_exported_once_complete(spark, tmp_path, warehouse, output):
    order = {"user_id": 1, "total_amount": 0.31}
    orders = [
        order,
        order | {"total_amount": 0.6},
        order | {"user_id": 2},
        order,
        order,
    ]
    items = [ORDER_ITEM, ORDER_ITEM, ORDER_ITEM, ORDER_ITEM | {"product_id": 9}]
    data_dir = write_data_dir(
        tmp_path / "data",
        users_raw=make_change_log_rows(
            {"user_id": 1, "full_name": ""},
            {"user_id": 2},
            {"user_id": 2, "__deleted": True},
        ),
        products_raw=make_change_log_rows({"product_id": 1}),
        orders_raw=make_change_log_rows(
            *(row | {"order_id": n} for n, row in enumerate(orders, 1))
        ),
        order_items_raw=make_change_log_rows(
            *(
                row | {"order_item_id": n, "order_id": n}
                for n, row in enumerate(items, 1)
            )
        ),
    )
    unresolved_orders = [(3, "missing_user"), (4, "missing_product"), (5, "no_items")]
    assert rows(export_order_documents(spark, data_dir, output), "order_id") == [(1,)]
    assert rows(warehouse.read("orders_held_back"), "order_id", "reason") == [
        (2, "total_mismatch"),
        *unresolved_orders,
    ]

    append_table_file(
        data_dir,
        "order_items_raw",
        make_change_log_rows(
            ORDER_ITEM | {"__seq": 9, "order_item_id": 0, "order_id": 2}
        ),
    )
    export_order_documents(spark, data_dir, output)
    files = Path(output, "order_documents", "current").glob("*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    item_ids_by_order = sorted(
        (doc["order_id"], [item["order_item_id"] for item in doc["items"]])
        for doc in documents
    )
    assert item_ids_by_order == [(1, [1]), (2, [0, 2])]
    assert documents[0]["customer"] == {"user_id": 1, "full_name": ""}
    assert (
        rows(warehouse.read("orders_held_back"), "order_id", "reason")
        == unresolved_orders
    )


def test_diff_matches_null_keys_and_treats_empty_strings_as_null(spark):
    schema = "id bigint, name string, units bigint"
    old_df = create_local_df(
        spark, [(None, "a", 1), (1, None, 1), (2, "a", None), (3, None, None)], schema
    )
    new_df = create_local_df(
        spark, [(None, "a", 2), (1, "", 1), (2, "a ", 0), (4, None, None)], schema
    )
    assert rows(diff_rows(old_df, new_df, "id"), "id", "change", "changed_columns") == [
        (None, "changed", "units"),
        (2, "changed", "name,units"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_export_is_diffed_against_previous_export_files(spark, tmp_path, output):
    data_dir = write_data_dir(
        tmp_path / "data",
        products_raw=make_change_log_rows({"product_id": 1}),
        order_items_raw=make_change_log_rows(ORDER_ITEM),
    )
    assert rows(diff_mart_exports(spark, data_dir, output)) == [
        (1, "added", None, 0.3, None)
    ]
    append_table_file(
        data_dir,
        "order_items_raw",
        make_change_log_rows(ORDER_ITEM | {"__seq": 2, "quantity": 4}),
    )
    assert rows(diff_mart_exports(spark, data_dir, output)) == [
        (1, "changed", 0.3, 0.4, "units_sold,revenue")
    ]
    files = Path(output, "exports", "current", "fct_product_sales").glob("*.csv")
    assert [file.name for file in files] == ["fct_product_sales-00000.csv"]
