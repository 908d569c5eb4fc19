"""Tests for querying a warehouse with SQL through the Spark catalog."""

import pytest

from changelake.errors import JobError
from changelake.plans.batch_run import RunSettings, run_batch
from changelake.plans.history.merges import merge_orders_current
from changelake.plans.history.snapshots import inventory_daily_snapshot
from changelake.plans.models.catalog import publish
from changelake.plans.models.staging import build_staging_view
from changelake.sources.dataset import LOGS, open_warehouse, read_lake
from changelake.sources.warehouse import Warehouse
from changelake.tables import INGEST_LOG, SOURCE_TABLES
from tests.support import assert_matches_definition, rows


def test_batch_run_publishes_every_layer(spark, odd_dir, output):
    warehouse = open_warehouse(spark, odd_dir, output, INGEST_LOG, *LOGS)
    report = run_batch(
        read_lake(spark, odd_dir), warehouse, RunSettings(catalog_prefix="odd")
    )
    assert report.statuses["publish"] == "success"
    assert_matches_definition(
        spark.table("odd_marts.fct_daily_sales"), odd_dir, "scheduled_batch_run"
    )
    for table in SOURCE_TABLES:
        assert rows(spark.table(f"odd_staging.{table.view}")) == rows(
            build_staging_view(warehouse.read(table.log), table)
        )
    assert spark.table("odd_dq.dq_not_null_stg_orders_order_id").count() == 1
    assert spark.table("odd_dq.dq_unique_stg_orders_order_id").count() == 0
    assert spark.table("odd_ops.check_log").count() == 2


def test_published_tables_reflect_later_writes_across_sessions(spark, warehouse):
    warehouse.replace("fct_daily_sales", spark.range(1))
    publish(warehouse, "shop")
    warehouse.replace("fct_daily_sales", spark.range(2))
    assert spark.newSession().table("shop_marts.fct_daily_sales").count() == 2
    assert spark.table("shop_staging.stg_orders").count() == 0


def test_marts_are_external_tables_and_never_replace_managed_tables(spark, warehouse):
    for mart_df in (spark.range(1), spark.range(2), spark.range(3).toDF("renamed")):
        warehouse.replace("fct_daily_sales", mart_df)
        publish(warehouse, "plain")
        assert spark.table("plain_marts.fct_daily_sales").columns == mart_df.columns
        assert rows(spark.table("plain_marts.fct_daily_sales")) == rows(mart_df)
    assert spark.catalog.getTable("plain_marts.fct_daily_sales").tableType == "EXTERNAL"

    spark.range(5).write.saveAsTable("plain_marts.fct_product_sales")
    warehouse.replace("fct_product_sales", spark.range(1))
    with pytest.raises(JobError, match="managed"):
        publish(warehouse, "plain")
    assert spark.table("plain_marts.fct_product_sales").count() == 5


def test_partitioned_tables_are_published_with_all_rows(
    spark, odd_dir, empty_dir, output
):
    for data_dir in (empty_dir, odd_dir):
        merge_orders_current(spark, data_dir, output)
        inventory_daily_snapshot(spark, data_dir, output)
        warehouse = Warehouse(spark, output)
        publish(warehouse, "split")
        for name in warehouse.tables:
            assert rows(spark.table(f"split_ops.{name}")) == rows(warehouse.read(name))
