"""Physical plan tests that catch scalability regressions not visible in job results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from changelake.operators.baskets import Baskets
from changelake.operators.lookup import lookup_join
from changelake.operators.merge import KeyedTable, next_batch
from changelake.operators.quantiles import summarize_distribution
from changelake.plans.history.snapshots import orders_as_of
from changelake.plans.ingest.load import ingest, write_latency_log
from changelake.plans.insights.recommendations import recommend
from changelake.plans.models.marts import daily_sales
from changelake.plans.models.staging import read_staging_view
from changelake.session import cached, spread
from changelake.sources.dataset import open_warehouse, read_table
from changelake.sources.lake import Lake
from changelake.streaming.topic_flow import deduplicate_within_batches
from changelake.tables import ORDERS, SOURCE_TABLES
from tests.support import (
    NOON,
    NOON_MS,
    get_physical_plan,
    recorded_writes,
    rows,
    settings,
    get_shuffled_columns,
)

# Simulate large inputs: disable auto-broadcast and lower the skew threshold from hundreds of megabytes to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("table", SOURCE_TABLES, ids=lambda table: table.name)
def test_staging_drops_old_versions_before_its_only_shuffle(spark, shop_dir, table):
    plan = get_physical_plan(read_staging_view(spark, shop_dir, table))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])
    assert "EqualTo(__deleted,true)" in plan


def test_daily_sales_prunes_unused_columns(spark, shop_dir):
    plan = get_physical_plan(daily_sales(read_staging_view(spark, shop_dir, ORDERS)))
    assert not re.search("user_id|status|updated_at|__op", plan)


def test_as_of_filter_is_pushed_down_to_scan(spark, shop_dir):
    assert "LessThanOrEqual(__ts_ms" in get_physical_plan(orders_as_of(spark, shop_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, how
):
    fact_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) as key", "xxhash64(id) as value"
    )
    dim_df = spark.range(900).groupBy(expr("id % 900").alias("key")).count()
    with settings(spark, LARGE_SCALE_CONF):
        result_df = (
            lookup_join(fact_df, dim_df, "key", how)
            .groupBy("key")
            .agg(F.max("value"), F.max(F.hash("*")))
        )
        assert (
            len(result_df.collect())
            == {"inner": 900, "left": 1000, "left_anti": 100}[how]
        )
        assert "skew=true" in get_physical_plan(result_df)


def test_recommend_uses_skew_join_for_global_product_ranking(spark):
    purchases_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) as user_id", "id % 500 as product_id"
    )
    with settings(spark, LARGE_SCALE_CONF):
        recommendations_df = recommend(purchases_df, 1)
        recommendations_df.collect()
        assert re.search(
            r"skew=true\) \[coalesce\(chart", get_physical_plan(recommendations_df)
        )


def test_page_rank_uses_skew_join_for_most_ordered_product(spark):
    items_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "xxhash64(id div 3) basket", "if(id % 3 = 0, 1, id % 999) item"
    )
    with settings(spark, LARGE_SCALE_CONF), recorded_writes() as writes:
        Baskets(items_df, "basket", "item").page_rank(1, 0.85)
        scores_df, _ = writes[-1]
        scores_df.collect()
        assert re.search(r"skew=true\) \[coalesce\(item", get_physical_plan(scores_df))


def test_ingest_shuffles_neither_file_contents_nor_parsed_rows(spark, shop_dir, output):
    lake = Lake(read_table(spark, shop_dir, "lake_objects"))
    with settings(spark, LARGE_SCALE_CONF), recorded_writes() as writes:
        ingest(lake, open_warehouse(spark, shop_dir, output, "ingest_log"))
        shuffled_columns = set().union(
            *[get_shuffled_columns(df.select("*")) for df, _ in writes]
        )
    assert "object_name" in shuffled_columns and not shuffled_columns & {
        "content",
        "image",
    }


def test_merge_does_not_shuffle_unmatched_target_rows(spark, warehouse):
    table = KeyedTable("stock", ("id",), "0")
    for count in (1000, 2):
        with settings(spark, LARGE_SCALE_CONF), recorded_writes() as writes, next_batch(
            warehouse, "test"
        ) as batch:
            table.keep_latest(
                batch, spark.range(count).withColumn("version", lit(1)), ["version"]
            ).store()
    ((_, plan),) = writes
    assert re.search(
        r"BroadcastHashJoin .* LeftAnti.*\n.*FileScan", plan.partition("Exchange")[0]
    )
    assert (
        re.search(r"BroadcastHashJoin .* LeftSemi.*\n.*FileScan", plan)
        and plan.count("FileScan") == 2
    )


def test_exact_percentile_reuses_exchange(spark, shop_dir):
    result_df = summarize_distribution(
        read_table(spark, shop_dir, ORDERS.log),
        ["status"],
        "__ts_ms",
        percent=95,
        bin_width=1 << 20,
    )
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_latency_log_shuffles_only_latencies_near_percentile(spark, warehouse):
    columns = (
        "if(id < 9000, 'orders', 'users') as table_name",
        f"{NOON_MS} - id * 1000 as ts_ms",
    )
    events_df = spark.range(10_000).selectExpr(*columns)
    with cached(events_df), recorded_writes() as writes:
        latency_df = write_latency_log(warehouse, events_df, NOON)
    assert rows(latency_df, "table_name", "p95_latency_seconds") == [
        ("orders", 8550.0),
        ("users", 9950.0),
    ]
    ((_, plan),) = writes
    _, *shuffle_subplans = re.split(r"Exchange hashpartitioning\(.*micros", plan)
    assert len(shuffle_subplans) == 1 and re.search(
        r"Filter .* IN \(1[46],1[46]\)", shuffle_subplans[0]
    )


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(0, 100, 1, cores), "id")
    )
    assert spread(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions() >= cores / 2


def test_batch_deduplication_reduces_duplicates_without_shuffle(spark):
    deduped_df = deduplicate_within_batches(
        spark.range(0, 100_000, 1, 2).selectExpr("string(least(id, 2)) as value")
    )
    assert "Exchange" not in get_physical_plan(deduped_df)
    assert set(rows(deduped_df)) == {("0",), ("1",), ("2",)}
    assert deduped_df.count() < 20
