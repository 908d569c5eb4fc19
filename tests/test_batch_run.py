"""End-to-end tests of the CLI against real files."""

from pathlib import Path

import pytest

from changelake.cli import main
from changelake.functions.times import epoch_millis, utc_now
from changelake.jobs import all_jobs
from changelake.plans.batch_run import run_batch
from changelake.plans.models.export import get_current_export_dir
from changelake.sources.lake import FolderLake
from changelake.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    append_table_file,
    make_envelope,
    write_lake_file,
    make_topic_record,
    rows,
)

ONE_SALE = {
    "users": {"user_id": 1},
    "products": {"product_id": 1, "price": 2.5},
    "inventory": {"product_id": 1, "quantity": 0},
    "orders": {
        "order_id": 1,
        "user_id": 1,
        "status": "PAID",
        "total_amount": 5.0,
        "created_at": NOON,
    },
    "order_items": {
        "order_item_id": 1,
        "order_id": 1,
        "product_id": 1,
        "quantity": 2,
        "unit_price": 2.5,
    },
}


class Shop:
    def __init__(self, spark, root):
        self.spark, self.data_dir = spark, root / "data"
        self.lake = str(root / "lake")
        self.warehouse_dir = str(root / "warehouse")

    def capture(self, *tables, age_seconds=0):
        ts_ms = epoch_millis(utc_now()) - 1000 * age_seconds
        envelopes = {
            table: make_envelope(ONE_SALE[table], {"quantity": 2}, ts_ms=ts_ms)
            for table in tables
        }
        records = [
            make_topic_record(f"shop.public.{table}", ts_ms, value)
            for table, value in envelopes.items()
        ]
        append_table_file(self.data_dir, "topic_records", records)
        assert (
            main(
                [
                    "land",
                    "--data-dir",
                    str(self.data_dir),
                    "--lake",
                    self.lake,
                    "--once",
                ]
            )
            == 0
        )

    def command(self, name, *options):
        return main([name, "--warehouse", self.warehouse_dir, *options])

    def run(self, *options):
        """Run the batch pipeline and return its exit code and the status of each unsuccessful stage."""
        exit_code = self.command("run", "--lake", self.lake, *options)
        stages = rows(self.read("stage_log"), "run_ts", "stage", "status")[-5:]
        return exit_code, {
            stage: status for _, stage, status in stages if status != "success"
        }

    def read(self, table):
        return Warehouse(self.spark, self.warehouse_dir).read(table)

    @property
    def export(self):
        return get_current_export_dir(self.spark, f"{self.warehouse_dir}/exports")


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, tmp_path)


def test_orphaned_order_item_fails_run_until_its_order_arrives(shop):
    shop.capture("users", "products", "inventory", "order_items")
    assert shop.run() == (1, {"test": "failed", "export": "skipped", "gate": "failed"})
    assert shop.export is None
    assert rows(
        shop.read("dq_relationships_stg_order_items_order_id"), "order_item_id"
    ) == [(1,)]
    shop.capture("orders")
    assert shop.run() == (0, {})
    assert shop.export is not None
    assert rows(shop.read("fct_daily_sales")) == [(NOON.date(), 1, 5.0, 5.0)]
    assert shop.read("check_log").count() == 4


def test_backlog_fails_the_gate_until_fresh_changes_arrive(shop):
    shop.capture(*ONE_SALE, age_seconds=17 * 3600)
    assert shop.run() == (1, {"gate": "failed"})
    assert shop.command("ingest", "--lake", shop.lake) == 0
    assert shop.command("gate") == 1
    assert shop.command("gate", "--latency-limit", "70000") == 0
    shop.capture("users")
    assert shop.command("ingest", "--lake", shop.lake) == shop.command("gate") == 0


def test_incremental_run_updates_sales_marts_and_reuses_last_full_run_test_results(
    shop,
):
    shop.capture("users", "products", "inventory")
    assert shop.run() == (0, {})
    shop.capture("orders", "order_items")
    assert shop.run("--incremental") == (0, {})
    assert (
        rows(shop.read("fct_daily_sales"), "revenue")
        == rows(shop.read("fct_product_sales"), "revenue")
        == [(5.0,)]
    )
    assert shop.read("test_runs").count() == 1


def test_jobs_read_warehouse_and_lake_without_modifying_them(spark, shop):
    shop.capture(*ONE_SALE)
    assert shop.command("ingest", "--lake", shop.lake) == 0
    shop.capture("orders")

    def run_job(name, *columns):
        return rows(all_jobs()[name](spark, shop.warehouse_dir), *columns)

    assert run_job("bi_top_products", "product_id", "revenue") == [(1, 5.0)]
    assert run_job("quality_gate", "check_name", "status") == [
        ("data_tests", "FAIL"),
        ("latency_sla", "PASS"),
    ]
    assert run_job("ingest_lake_to_raw", "table_name", "__seq") == [("orders", 6)]
    assert (
        Warehouse(spark, shop.warehouse_dir).progress("ingest")["runs"]
        == shop.read("orders_raw").count()
        == 1
    )


def test_gate_runs_after_a_failed_ingest(shop):
    # The malformed line is synthetic test data.
    write_lake_file(Path(shop.lake), "orders", 1, "{cut")
    skipped = dict.fromkeys(["build", "test", "export"], "skipped")
    assert shop.run("--strict") == (
        1,
        {"ingest": "failed", **skipped, "gate": "failed"},
    )
    assert rows(shop.read("check_log"), "check_name", "status") == [
        ("data_tests", "FAIL"),
        ("latency_sla", "PASS"),
    ]


def test_export_before_build_fails_with_missing_table_error(shop, caplog):
    assert shop.command("export") == 1
    assert "no table fct_daily_sales" in caplog.text


def test_gate_reports_the_model_that_failed_to_build(spark, tmp_path, output):
    warehouse = Warehouse(
        spark, output, existing={"users_raw": [str(tmp_path / "missing")]}
    )
    report = run_batch(FolderLake(spark, tmp_path / "lake"), warehouse)
    assert report.statuses["build"] == "failed"
    assert "model.warehouse.stg_users" in report.stages[-1].detail


def test_maintenance_commands_preserve_results(shop, capsys):
    shop.capture(*ONE_SALE)
    assert shop.command("rebuild", "--lake", shop.lake) == 0
    assert shop.command("compact-logs", "--horizon", "2100-01-01") == 0
    assert shop.command("compact-lake", "--lake", shop.lake) == 0
    assert shop.command("build") == shop.command("export") == 0
    assert capsys.readouterr().out.strip() == shop.export
    assert shop.command("expired") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(ONE_SALE)
    assert shop.command("refresh") == 0
    query = "select revenue * price from fct_product_sales join stg_products using (product_id)"
    assert shop.command("sql", query) == 0
    assert "12.5" in capsys.readouterr().out
    assert shop.command("publish", "live") == 0
    assert "live_marts.fct_daily_sales" in capsys.readouterr().out.splitlines()


def test_streams_and_jobs_run_from_the_command_line(spark, shop, tmp_path):
    shop.capture(*ONE_SALE)
    live_dir, alerts_dir, save_dir = (
        str(tmp_path / name) for name in ("live", "alerts", "saved")
    )
    stream_args = ["--data-dir", str(shop.data_dir), "--once"]
    assert (
        main(["stream", "current-orders", "--warehouse", live_dir, *stream_args]) == 0
    )
    assert (
        main(
            [
                "stock-alerts",
                "--warehouse",
                alerts_dir,
                "--products-from",
                shop.warehouse_dir,
                *stream_args,
            ]
        )
        == 0
    )
    assert main(["job", "route_topics", str(shop.data_dir), "--save", save_dir]) == 0
    assert Warehouse(spark, live_dir).read("live_orders").count() == 1
    assert Warehouse(spark, alerts_dir).read("stockout_alerts").count() == 1
    assert spark.read.parquet(save_dir).count() == len(ONE_SALE)
