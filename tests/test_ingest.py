"""Tests for ingesting lake files from disk. The malformed lines are synthetic test data."""

import os
from datetime import timedelta

import pytest

from changelake.errors import MalformedLineError
from changelake.plans.ingest import runs
from changelake.plans.ingest.load import (
    ingest,
    last_seq,
    rebuild,
    read_ingest_log,
    write_load,
)
from changelake.sources.dataset import LOGS, open_warehouse
from changelake.sources.lake import FolderLake
from changelake.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    NOON_MS,
    append_table_file,
    assert_matches_definition,
    query_sql_definition,
    make_envelope,
    fail_after,
    write_lake_file,
    put_object,
    query,
    rows,
    scanned_rows,
    settings,
    write_data_dir,
)


@pytest.fixture
def lake_dir(tmp_path):
    return tmp_path / "lake"


@pytest.fixture
def load(spark, lake_dir, output):
    """Provide a function that runs an ingest as a new process would and returns the warehouse."""

    def run_ingest(**options):
        warehouse = Warehouse(spark, output)
        ingest(FolderLake(spark, lake_dir), warehouse, **options)
        return warehouse

    return run_ingest


def order(order_id, **options):
    return make_envelope({"order_id": order_id}, **options)


def test_sequence_numbers_are_ordered_by_table_file_name_and_line(lake_dir, load):
    write_lake_file(lake_dir, "orders", 2, order(3))
    write_lake_file(
        lake_dir,
        "orders",
        1,
        order(1),
        "",
        make_envelope(None, op="t"),
        f" {order(2)}\r",
    )
    write_lake_file(lake_dir, "users", 9, make_envelope({"user_id": 1}))
    write_lake_file(lake_dir, "orders_audit", 1, order(99))
    warehouse = load()
    assert rows(warehouse.read("users_raw"), "__seq") == [(1,)]
    assert rows(warehouse.read("orders_raw"), "__seq", "order_id") == [
        (2, 1),
        (3, 2),
        (4, 3),
    ]


def test_last_seq_skips_older_files(spark, tmp_path, output, monkeypatch):
    data_dir = write_data_dir(
        tmp_path / "data",
        users_raw=[{"__seq": 101}],
        orders_raw=[{"__seq": n} for n in range(99)],
    )
    append_table_file(data_dir, "orders_raw", [{"__seq": 102}])
    df_class, collected_dfs = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected_dfs.append(df) or original_collect(df)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert last_seq(open_warehouse(spark, data_dir, output, *LOGS)) == 102
    assert sum(map(scanned_rows, collected_dfs)) == 2


@pytest.mark.parametrize(
    ("users", "orders", "last"),
    [
        ([], [], 0),
        ([9, 1], [9, 2], 9),
        ([None], [3, 8, None, 8, 1], 8),
        ([-5], [-7, -2], -2),
        ([0], [-1], 0),
    ],
)
def test_last_seq_is_the_maximum_across_all_logs(
    spark, tmp_path, output, users, orders, last
):
    logs = {
        "users_raw": [{"__seq": seq} for seq in users],
        "orders_raw": [{"__seq": seq} for seq in orders],
    }
    assert (
        last_seq(
            open_warehouse(
                spark, write_data_dir(tmp_path / "data", **logs), output, *LOGS
            )
        )
        == last
    )


def test_late_arriving_file_with_older_name_and_mtime_is_loaded_once(lake_dir, load):
    write_lake_file(lake_dir, "orders", 5, order(1))
    load()
    os.utime(
        lake_dir / write_lake_file(lake_dir, "orders", 1, order(2), day="2026-03-01"),
        (1, 1),
    )
    load()
    warehouse = load()
    assert rows(warehouse.read("orders_raw"), "__seq", "order_id") == [(1, 1), (2, 2)]
    assert (
        warehouse.read("ingest_log").count()
        == warehouse.read("latency_log").count()
        == 2
    )


def test_invalid_lines_are_quarantined_and_their_file_is_logged(lake_dir, load):
    object_name = write_lake_file(lake_dir, "orders", 1, "", order(1)[:-1], "{}")
    load()
    warehouse = load()
    assert rows(warehouse.read("quarantine")) == [
        (object_name, 2, "orders", "malformed", order(1)[:-1]),
        (object_name, 3, "orders", "no_row", "{}"),
    ]
    assert rows(read_ingest_log(warehouse), "object_name", "rows_loaded") == [
        (object_name, 0)
    ]


def test_latency_is_logged_per_table_with_a_shared_run_timestamp(lake_dir, load):
    write_lake_file(
        lake_dir,
        "orders",
        1,
        *[order(n, ts_ms=NOON_MS - 1000 * n) for n in range(1, 21)],
        order(0, ts_ms=None),
    )
    write_lake_file(
        lake_dir, "users", 1, make_envelope({"user_id": 1}, ts_ms=NOON_MS + 1500)
    )
    write_lake_file(
        lake_dir, "products", 1, make_envelope({"product_id": 1}, ts_ms=None)
    )
    assert rows(load(run_ts=NOON).read("latency_log")) == [
        (NOON, "orders", 20, 10.5, 20.0, 20.0),
        (NOON, "users", 1, -1.5, -1.5, -1.5),
    ]


def test_strict_run_commits_earlier_files_and_resumes_at_the_malformed_file(
    spark, lake_dir, load, output
):
    write_lake_file(lake_dir, "orders", 1, order(1))
    malformed_file = write_lake_file(lake_dir, "orders", 2, order(2), "", "retrying")
    write_lake_file(lake_dir, "orders", 3, order(3))
    for _ in range(2):
        with pytest.raises(MalformedLineError, match=f"line 3 of {malformed_file}"):
            load(strict=True)
        assert rows(Warehouse(spark, output).read("orders_raw"), "order_id") == [(1,)]
    write_lake_file(lake_dir, "orders", 2, order(2))
    assert rows(load(strict=True).read("orders_raw"), "__seq", "order_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("record_files", [False, True])
def test_uncommitted_rows_from_interrupted_run_are_discarded(
    spark, lake_dir, load, warehouse, record_files
):
    write_lake_file(lake_dir, "orders", 2, order(2))
    deleted_file = write_lake_file(lake_dir, "users", 1, make_envelope({"user_id": 1}))
    uncommitted_load = write_load(
        FolderLake(spark, lake_dir).objects(), warehouse, record_files=record_files
    )
    assert uncommitted_load.written["orders_raw"].count() == 1
    (lake_dir / deleted_file).unlink()
    write_lake_file(lake_dir, "orders", 1, order(1))
    assert rows(runs.read_loaded_changes(load()), "__seq", "row_id") == [(1, 1), (2, 2)]
    assert warehouse.read("ingest_log").count() == 2


def test_next_run_completes_an_interrupted_rebuild(spark, lake_dir, load, monkeypatch):
    write_lake_file(lake_dir, "users", 1, make_envelope({"user_id": 7}))
    write_lake_file(lake_dir, "orders", 1, order(8))
    warehouse = load()
    fail_after(monkeypatch, Warehouse, "set_aside")
    with pytest.raises(OSError, match="stopped for the test"):
        rebuild(FolderLake(spark, lake_dir), warehouse)
    assert rows(runs.read_loaded_changes(load()), "__seq", "row_id") == [(1, 7), (2, 8)]


def test_rebuild_drops_rows_from_expired_files_and_resets_sequence_numbers(
    spark, lake_dir, load
):
    expired_file = write_lake_file(
        lake_dir, "users", 1, make_envelope({"user_id": 1}), "retrying"
    )
    retained_file = write_lake_file(lake_dir, "orders", 1, order(1), "retrying")
    warehouse = load()
    (lake_dir / expired_file).unlink()
    for _ in range(2):
        rebuild(FolderLake(spark, lake_dir), warehouse)
    warehouse = load()
    assert rows(runs.read_loaded_changes(warehouse), "table_name", "__seq") == [
        ("orders", 1)
    ]
    assert rows(warehouse.read("ingest_log"), "object_name") == [(retained_file,)]
    assert rows(warehouse.read("quarantine"), "object_name") == [(retained_file,)]


def test_ingest_is_a_noop_when_lake_is_missing(load):
    assert not load().tables


def test_empty_files_are_logged_and_loaded_files_are_not_reread(spark, lake_dir, load):
    empty_file = write_lake_file(lake_dir, "orders", 1)
    loaded_file = write_lake_file(lake_dir, "orders", 3, order(1))
    ingest_log_df = read_ingest_log(load())
    assert rows(ingest_log_df, "object_name", "rows_loaded") == [
        (empty_file, 0),
        (loaded_file, 1),
    ]
    late_file = write_lake_file(lake_dir, "orders", 2, order(2))
    (input_file,) = FolderLake(spark, lake_dir).pending(ingest_log_df).inputFiles()
    assert input_file.endswith(late_file)


def test_ingest_from_files_matches_ingest_from_archive(spark, lake_dir, output):
    shop_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    for object_name, content in query(
        shop_dir, "select object_name, content from lake_objects"
    )[1]:
        put_object(lake_dir, object_name, content)
    warehouse = open_warehouse(spark, shop_dir, output, "ingest_log", *LOGS)
    initial_count = runs.read_loaded_changes(warehouse).count()
    ingest(FolderLake(spark, lake_dir), warehouse)
    expected_changes = query_sql_definition(
        shop_dir, "ingest_lake_to_raw", "table_name, __seq, __ts_ms"
    )
    appended_df = runs.read_loaded_changes(warehouse).dropna(subset="object_name")
    assert rows(appended_df, "table_name", "__seq", "__ts_ms") == expected_changes
    assert runs.read_loaded_changes(warehouse).count() == initial_count + len(
        expected_changes
    )
    expected_ingest_log = query_sql_definition(
        shop_dir, "ingest_file_log", "object_name, rows_loaded"
    )
    assert (
        rows(read_ingest_log(warehouse), "object_name", "rows_loaded")
        == expected_ingest_log
    )


def test_sequence_numbers_are_stable_when_parsed_lines_are_recomputed(
    spark, odd_dir, small_hot_keys, monkeypatch
):
    """Simulate executor loss by clearing the cache before every write."""
    original_write = Warehouse.write_partition

    def clear_cache_and_write(*args):
        spark.catalog.clearCache()
        return original_write(*args)

    monkeypatch.setattr(Warehouse, "write_partition", clear_cache_and_write)
    assert_matches_definition(
        runs.ingest_lake_to_raw(spark, odd_dir), odd_dir, "ingest_lake_to_raw"
    )


def test_ingest_from_data_dir_is_idempotent(spark, odd_dir, output):
    assert runs.ingest_lake_to_raw(spark, odd_dir, output).count() > 0
    assert runs.ingest_lake_to_raw(spark, odd_dir, output).count() == 0
    assert runs.ingest_file_log(spark, odd_dir, output).filter("is_new").count() == 0
    assert (
        runs.ingest_latency_log(
            spark, odd_dir, output, NOON + timedelta(days=9)
        ).count()
        == 0
    )


def test_latency_logging_is_idempotent(spark, odd_dir, output):
    for _ in range(2):
        assert_matches_definition(
            runs.ingest_latency_log(spark, odd_dir, output),
            odd_dir,
            "ingest_latency_log",
        )
    assert_matches_definition(
        Warehouse(spark, output).read("latency_log"), odd_dir, "ingest_latency_log"
    )


def test_ingest_after_simulated_crash_recovery_adds_no_rows(spark, odd_dir, output):
    assert runs.ingest_restart_after_stop(spark, odd_dir, output).count() > 0
    assert runs.ingest_lake_to_raw(spark, odd_dir, output).count() == 0
