"""Tests for merges and compaction."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from changelake.errors import VerificationError
from changelake.operators.merge import next_batch
from changelake.plans.history import compaction, merges
from changelake.plans.history.snapshots import inventory_daily_snapshot
from changelake.plans.ingest.load import last_seq
from changelake.plans.lake.upkeep import (
    compact_lake,
    compute_file_stats,
    verify_line_counts,
)
from changelake.sources.dataset import LOGS, open_warehouse, read_lake
from changelake.sources.warehouse import Warehouse
from changelake.tables import ORDERS, USERS
from tests.support import NOON, NOON_MS, assert_matches_definition, log, rows


def merge_batches(warehouse, merge_fn, table, *batches):
    for changes in batches:
        with next_batch(warehouse, "test") as batch:
            merge_fn(
                batch, merges.get_logged_changes(log(warehouse.spark, table, *changes))
            )


@pytest.mark.parametrize(
    "job",
    [
        merges.merge_orders_current,
        merges.merge_users_history,
        compaction.compact_change_log,
    ],
)
def test_job_is_idempotent(spark, odd_dir, output, job):
    job(spark, odd_dir, output)
    assert_matches_definition(job(spark, odd_dir, output), odd_dir, job.__name__)


def test_tombstone_takes_precedence_over_late_arriving_change(warehouse):
    deletes = [{"order_id": 1, "__deleted": True}, {"order_id": 2, "__deleted": True}]
    updates = [
        {"order_id": 1, "__ts_ms": NOON_MS - 1},
        {"order_id": 2, "__ts_ms": NOON_MS + 1},
    ]
    merge_batches(warehouse, merges.merge_orders, ORDERS, deletes, updates)
    assert rows(warehouse.read("orders_current"), "order_id", "__deleted") == [
        (1, True),
        (2, False),
    ]


def test_late_arriving_change_splits_scd2_interval_containing_noop_update(warehouse):
    def make_user_change(name, offset_seconds):
        return {
            "user_id": 1,
            "full_name": name,
            "__ts_ms": NOON_MS + 1000 * offset_seconds,
        }

    merge_batches(
        warehouse,
        merges.merge_users,
        USERS,
        [make_user_change("a", 0), make_user_change("a", 2), {"user_id": 2}],
        [make_user_change("b", 1)],
    )
    timestamps = [
        NOON + timedelta(seconds=offset_seconds) for offset_seconds in range(3)
    ]
    assert rows(
        warehouse.read("users_history"),
        "user_id",
        "valid_from",
        "valid_to",
        "full_name",
    ) == [
        (1, timestamps[0], timestamps[1], "a"),
        (1, timestamps[1], timestamps[2], "b"),
        (1, timestamps[2], None, "a"),
        (2, timestamps[0], None, None),
    ]


def test_compaction_that_would_change_the_state_is_not_published(
    spark, odd_dir, output, monkeypatch
):
    monkeypatch.setattr(
        compaction,
        "compacted",
        lambda changes_df, *_: changes_df.filter("not __deleted"),
    )
    with pytest.raises(VerificationError):
        compaction.compact_logs(open_warehouse(spark, odd_dir, output, *LOGS), NOON)
    assert not Warehouse(spark, output).tables


def test_compaction_preserves_sequence_high_water_mark(spark, warehouse):
    warehouse.replace(
        "orders_raw", log(spark, ORDERS, {"order_id": 1}, {"order_id": 1, "__ts_ms": 0})
    )
    compaction.compact_logs(warehouse, datetime(2027, 1, 1))
    assert (rows(warehouse.read("orders_raw"), "__seq"), last_seq(warehouse)) == (
        [(1,)],
        2,
    )


def test_compacted_lake_segments_are_size_bounded_and_contiguous(
    spark, shop_dir, warehouse
):
    lake = read_lake(spark, shop_dir)
    target_bytes = 40_000
    compact_lake(lake, warehouse)
    assert_matches_definition(
        compact_lake(lake, warehouse, target_bytes), shop_dir, "compact_lake_files"
    )
    line_span = F.max("line_no") - F.min("line_no") + 1
    text_bytes = F.sum(octet_length("line"))
    file_stats_df = (
        warehouse.read("compacted_lake")
        .groupBy("_metadata.file_path")
        .agg(text_bytes, line_span == count("*"))
    )
    max_source_bytes = compute_file_stats(lake).agg(F.max("byte_count")).first()[0]
    assert all(
        size <= target_bytes + max_source_bytes and is_contiguous
        for _, size, is_contiguous in file_stats_df.collect()
    )
    assert file_stats_df.count() < lake.all_objects().count() / 3


def test_line_count_verification_detects_missing_lines(spark, odd_dir, warehouse):
    lake = read_lake(spark, odd_dir)
    with pytest.raises(VerificationError):
        verify_line_counts(
            compute_file_stats(lake),
            compact_lake(lake, warehouse).filter("line_no <> 7"),
        )


def test_snapshots_are_partitioned_by_date(spark, odd_dir):
    assert all(
        "/snapshot_date=" in file
        for file in inventory_daily_snapshot(spark, odd_dir).inputFiles()
    )
