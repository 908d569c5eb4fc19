"""Tests for staging views, marts, model builds and exports. All names and emails are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.errors import BuildError
from changelake.operators.merge import next_batch
from changelake.plans.ingest.load import ingest, rebuild
from changelake.plans.models import marts
from changelake.plans.models.build import ModelBuild, build_marts
from changelake.plans.models.daily_totals import (
    apply_order_changes,
    refresh_daily_sales_incremental,
)
from changelake.plans.models.export import (
    get_current_export_dir,
    export_marts,
    export_marts_csv,
)
from changelake.plans.models.product_totals import apply_product_changes
from changelake.plans.models.refresh import incremental_batch_run, refresh_sales_marts
from changelake.plans.models.staging import build_staging_view, stg_orders
from changelake.session import run_in_parallel, create_local_df, new_work_dir
from changelake.sources.csv_files import read_csv, write_csv
from changelake.sources.dataset import LOGS, open_warehouse, read_lake
from changelake.sources.files import Folder
from changelake.sources.warehouse import Warehouse
from changelake.tables import INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS, USERS
from tests.support import (
    NOON,
    NOON_MS,
    assert_matches_definition,
    fail_after,
    log,
    rows,
    write_data_dir,
)


def staged(spark, table, *changes, **options):
    return build_staging_view(log(spark, table, *changes), table, **options)


def read_mart_export(export_dir, mart):
    records = []
    for part_file in sorted(Path(export_dir.removeprefix("file:"), mart).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_update_supersedes_insert_with_same_timestamp(spark):
    insert = {"order_id": 48, "total_amount": 0.0}
    update = {"order_id": 48, "total_amount": 120.5}
    null_ts_change = {"order_id": 48, "total_amount": 1.0, "__ts_ms": None}
    assert rows(
        staged(spark, ORDERS, insert, update, null_ts_change), "total_amount"
    ) == [(120.5,)]


def test_deleted_row_is_retained_unless_deletes_are_applied(spark):
    changes = [
        {"order_id": 1, "status": "PAID"},
        {"order_id": 1, "status": "PAID", "__deleted": True},
        {"order_id": 1, "status": "CREATED", "__ts_ms": NOON_MS - 1},
    ]
    assert rows(staged(spark, ORDERS, *changes), "status") == [("PAID",)]
    assert rows(staged(spark, ORDERS, *changes, apply_deletes=True)) == []


def test_staging_view_is_registered_in_spark_sql(spark, odd_dir):
    assert (
        stg_orders(spark, odd_dir).count()
        == spark.sql("select * from stg_orders").count()
        > 0
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_daily_sales_includes_cancelled_orders_and_rounds_half_away_from_zero(
    spark, sign
):
    paid = {
        "order_id": 1,
        "status": "PAID",
        "total_amount": sign * 1.15,
        "created_at": NOON,
    }
    cancelled = {
        "order_id": 2,
        "status": "CANCELLED",
        "total_amount": sign * 0.86,
        "created_at": NOON,
    }
    sales = marts.daily_sales(staged(spark, ORDERS, paid, cancelled))
    assert rows(sales) == [(NOON.date(), 2, sign * 2.01, sign * 1.01)]


def test_user_without_orders_has_zero_totals(spark):
    summary = marts.user_summary(
        staged(spark, USERS, {"user_id": 1}), staged(spark, ORDERS)
    )
    assert rows(summary) == [(1, None, None, 0, 0.0, None, None, False)]


def test_product_sales_requires_order_items_but_not_inventory(spark):
    item = {"order_id": 1, "product_id": 1, "quantity": 3, "unit_price": 0.1}
    items = staged(
        spark, ORDER_ITEMS, item | {"order_item_id": 1}, item | {"order_item_id": 2}
    )
    products = staged(spark, PRODUCTS, {"product_id": 1}, {"product_id": 2})
    sales = marts.product_sales(items, products, staged(spark, INVENTORY))
    assert rows(sales) == [(1, None, None, None, 1, 6, 0.6, None)]


def test_rerun_overwrites_mart(spark, odd_dir, shop_dir, output):
    marts.fct_daily_sales(spark, shop_dir, output)
    marts.fct_daily_sales(spark, odd_dir, output)
    assert_matches_definition(
        Warehouse(spark, output).read("fct_daily_sales"), odd_dir, "fct_daily_sales"
    )


def test_missing_source_blocks_only_downstream_models(spark, tmp_path, output):
    data_dir = write_data_dir(tmp_path / "data")
    Path(data_dir, "inventory_raw.parquet").rename(tmp_path / "elsewhere")
    build = ModelBuild(open_warehouse(spark, data_dir, output, *LOGS)).run()
    unbuilt_statuses = {name: build.statuses[name] for name in build.missing}
    assert unbuilt_statuses == {
        "stg_inventory": "error",
        "fct_product_sales": "skipped",
    }
    assert {"fct_daily_sales", "mart_user_purchase_summary"} <= set(
        Warehouse(spark, output).tables
    )
    with pytest.raises(BuildError, match="fct_product_sales, stg_inventory"):
        build.require_complete()


def test_export_writes_sorted_plain_csv_and_overwrites_previous_export(
    spark, empty_dir, odd_dir, output
):
    export_marts_csv(spark, empty_dir, output)
    customers = export_marts_csv(spark, odd_dir, output)
    export_dir = get_current_export_dir(spark, f"{output}/exports")
    dates = [
        row["order_date"]
        for row in read_mart_export(export_dir, "fct_daily_sales")
        if row["order_date"]
    ]
    revenues = [
        row["revenue"]
        for row in read_mart_export(export_dir, "fct_product_sales")
        if row["revenue"]
    ]
    users = read_mart_export(export_dir, "mart_user_purchase_summary")
    assert dates == sorted(dates) != []
    assert revenues == [
        f"{value:.2f}" for value in sorted(map(float, revenues), reverse=True)
    ]
    assert float(revenues[0]) > 1e7
    assert list(users[0]) == customers.columns
    assert sorted(row["full_name"] for row in users) == sorted(
        name or "" for (name,) in rows(customers, "full_name")
    )


@pytest.mark.parametrize("moves_done", [2, 4, 5, 6])
def test_export_has_stable_file_names_and_is_consistent_after_failure(
    spark, tmp_path, monkeypatch, moves_done
):
    def export(version):
        df = create_local_df(
            spark,
            [(0, 0, 0, version)],
            "order_date int, revenue int, product_id int, user_id int",
        )
        return export_marts(spark, dict.fromkeys(names, df), str(tmp_path))

    names = sorted([marts.DAILY_SALES, marts.PRODUCT_SALES, marts.USER_SUMMARY])
    export(1)
    fail_after(monkeypatch, Folder, "move", moves_done)
    with pytest.raises(OSError, match="stopped for the test"):
        export(2)
    versions = [
        row["user_id"]
        for name in names
        for row in read_mart_export(get_current_export_dir(spark, str(tmp_path)), name)
    ]
    assert versions in (["1"] * 3, ["2"] * 3)
    assert read_mart_export(export(3), names[0])[0]["user_id"] == "3"
    assert sorted(file.name for file in tmp_path.glob("current/*/*.csv")) == [
        f"{name}-00000.csv" for name in names
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(',"\\\r\n\t #\0﻿a😀', max_size=4) | st.text(),
        min_size=300,
        max_size=300,
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, texts):
    input_rows = [(i, text, text) for i, text in enumerate(texts)]
    df = create_local_df(spark, input_rows, "id bigint, a string, b string")
    path = new_work_dir(spark)
    write_csv(df, path)
    assert rows(read_csv(spark, path, df.schema)) == [
        (i, a or None, b or None) for i, a, b in input_rows
    ]


def test_csv_boolean_parsing_is_case_insensitive(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("id,flag\n1,TRUE\n2,False\n3,\n")
    assert rows(read_csv(spark, str(tmp_path), "id int, flag boolean")) == [
        (1, True),
        (2, False),
        (3, None),
    ]


def test_incremental_refresh_matches_full_build_and_is_idempotent(
    spark, odd_dir, output
):
    assert refresh_daily_sales_incremental(spark, odd_dir, output).count() > 0
    assert refresh_daily_sales_incremental(spark, odd_dir, output).count() == 0
    assert_matches_definition(
        Warehouse(spark, output).read(marts.DAILY_SALES), odd_dir, "fct_daily_sales"
    )


def test_refreshed_marts_match_full_build_before_and_after_log_rebuild(
    spark, odd_dir, output
):
    for _ in range(2):
        assert_matches_definition(
            incremental_batch_run(spark, odd_dir, output),
            odd_dir,
            "incremental_batch_run",
        )
    warehouse = Warehouse(spark, output)
    assert_matches_definition(
        warehouse.read(marts.DAILY_SALES), odd_dir, "scheduled_batch_run"
    )

    rebuild(read_lake(spark, odd_dir), warehouse)
    refresh_sales_marts(warehouse)
    refreshed_marts = {
        name: rows(warehouse.read(name))
        for name in (marts.DAILY_SALES, marts.PRODUCT_SALES)
    }
    built_models = ModelBuild(warehouse).run().models
    assert refreshed_marts == {
        name: rows(built_models[name]) for name in refreshed_marts
    }


def test_refresh_resumes_after_failure_and_full_build(
    spark, odd_dir, output, monkeypatch
):
    warehouse = open_warehouse(spark, odd_dir, output, "ingest_log", *LOGS)
    lake = read_lake(spark, odd_dir)
    refresh_sales_marts(warehouse)
    ingest(lake.uploaded_before(datetime(2026, 4, 2)), warehouse)
    fail_after(monkeypatch, Warehouse, "overwrite_parts", 3)
    with pytest.raises(OSError, match="stopped for the test"):
        refresh_sales_marts(warehouse)
    ingest(lake, warehouse)
    build_marts(warehouse)
    refresh_sales_marts(warehouse)
    assert_matches_definition(
        warehouse.read(marts.DAILY_SALES), odd_dir, "scheduled_batch_run"
    )
    assert_matches_definition(
        warehouse.read(marts.PRODUCT_SALES), odd_dir, "incremental_batch_run"
    )


@pytest.mark.parametrize("stopped_batch", [0, 1])
@pytest.mark.parametrize(
    "missing",
    [(marts.DAILY_SALES, marts.PRODUCT_SALES), ("daily_totals", "product_totals")],
)
def test_retry_recovers_from_failed_mart_or_totals_write(
    spark, warehouse, monkeypatch, missing, stopped_batch
):
    def apply_batch(batch_id):
        change = {
            "__seq": batch_id,
            "order_id": batch_id,
            "created_at": datetime(2026, 3, 1),
        }
        item = change | {
            "order_item_id": batch_id,
            "product_id": 7,
            "quantity": 2,
            "unit_price": 1.5,
        }
        orders = log(spark, ORDERS, change | {"total_amount": 3.0})
        sources = (
            log(spark, ORDER_ITEMS, item),
            log(spark, PRODUCTS, {"product_id": 7}),
            log(spark, INVENTORY),
        )
        with next_batch(warehouse, "test") as batch:
            run_in_parallel(
                spark,
                lambda: apply_order_changes(batch, orders),
                lambda: apply_product_changes(batch, *sources),
            )

    def overwrite_or_fail(name, *args):
        if name in missing:
            raise OSError("stopped for the test")
        Warehouse.overwrite_parts(warehouse, name, *args)

    for batch_id in range(2):
        if batch_id == stopped_batch:
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="stopped for the test"
            ):
                patch.setitem(vars(warehouse), "overwrite_parts", overwrite_or_fail)
                apply_batch(batch_id)
        apply_batch(batch_id)
    assert rows(warehouse.read(marts.DAILY_SALES)) == [(date(2026, 3, 1), 2, 6.0, 3.0)]
    assert rows(warehouse.read(marts.PRODUCT_SALES)) == [
        (7, None, None, None, 2, 4, 6.0, None)
    ]


def test_order_changes_rewrite_only_affected_date_partition(spark, warehouse):
    orders = [
        {"order_id": n, "total_amount": 1.0, "created_at": datetime(2026, 3, 1 + n % 5)}
        for n in range(50)
    ]
    with next_batch(warehouse, "test") as batch:
        apply_order_changes(batch, log(spark, ORDERS, *orders))
    old_files = set(warehouse.read(marts.DAILY_SALES).inputFiles())
    changes = [
        orders[0] | {"__seq": 90, "total_amount": 3.0},
        orders[1] | {"__seq": 91, "status": "PAID"},
    ]
    with next_batch(warehouse, "test") as batch:
        update = apply_order_changes(batch, log(spark, ORDERS, *changes))
        assert rows(update.signed(), "order_date", "revenue") == [
            (date(2026, 3, 1), 10),
            (date(2026, 3, 1), 12),
        ]
    assert (
        len(old_files),
        len(old_files & set(warehouse.read(marts.DAILY_SALES).inputFiles())),
    ) == (5, 4)


def test_order_date_change_removes_emptied_day_from_mart(spark, warehouse):
    for seq, day in enumerate([1, 2]):
        change = {
            "__seq": seq,
            "order_id": 1,
            "total_amount": 5.0,
            "created_at": datetime(2026, 3, day),
        }
        with next_batch(warehouse, "test") as batch:
            apply_order_changes(batch, log(spark, ORDERS, change))
    assert rows(warehouse.read(marts.DAILY_SALES)) == [(date(2026, 3, 2), 1, 5.0, 5.0)]
