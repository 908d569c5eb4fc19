"""Tests for warehouse tables, the run lock, upserts and the shared directory."""

import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import expr

from changelake.cli import main
from changelake.errors import ConcurrentRunError
from changelake.operators.merge import KeyedTable, next_batch
from changelake.session import materialize, get_shared_dir, create_local_df
from changelake.sources.warehouse import LOCK, Warehouse
from tests.support import rows

STOCK = KeyedTable("stock", ("id",), "id div 10")
HOUR = timedelta(hours=1)


def make_versions_df(spark, *records):
    return create_local_df(spark, records, "id bigint, version bigint")


def merge_batch(warehouse, merge_fn, changes_df, *args):
    with next_batch(warehouse, "job") as batch:
        merge_fn(batch, changes_df, *args).store()


def test_tables_are_plain_parquet_at_fixed_paths_and_metadata_does_not_grow(
    spark, warehouse, output
):
    metadata_sizes = []
    for run in range(3):
        warehouse.replace("mart", spark.range(run + 1))
        for _ in range(2):
            warehouse.write_partition("log", f"run_no={run}", spark.range(1))
        merge_batch(warehouse, STOCK.upsert, make_versions_df(spark, (1, run)))
        metadata_sizes.append(
            {
                path: path.stat().st_size
                for path in Path(output).rglob("*")
                if ".parquet" not in str(path)
            }
        )
    for name, count in {"mart": 3, "log": 3, "stock": 1}.items():
        assert duckdb.sql(
            f"select count(*) from '{output}/{name}.parquet/**/*.parquet'"
        ).fetchall() == [(count,)]
    assert metadata_sizes[0] == metadata_sizes[-1] and Warehouse(
        spark, output
    ).progress("job") == {"last_batch": 2}


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    merge_batch(warehouse, STOCK.upsert, make_versions_df(spark, (1, 1), (11, 1)))
    failing_df = spark.range(0, 20, 1, 4).withColumn(
        "version", expr("if(id = 19, raise_error('stopped'), 2L)")
    )
    with pytest.raises(Exception, match="stopped"):
        merge_batch(warehouse, STOCK.upsert, failing_df)
    assert rows(warehouse.read("stock")) == [(1, 1), (11, 1)]


def test_lock_rejects_concurrent_runs_until_released(spark, warehouse, output):
    with warehouse.exclusive(HOUR), pytest.raises(ConcurrentRunError), Warehouse(
        spark, output
    ).exclusive(HOUR):
        pass
    with Warehouse(spark, output).exclusive(HOUR):
        pass


def test_lock_rejects_writers_that_do_not_acquire_it(spark, warehouse, output):
    with warehouse.exclusive(HOUR):
        with pytest.raises(ConcurrentRunError):
            Warehouse(spark, output).replace("mart", spark.range(5))
        warehouse.replace("mart", spark.range(1))
    assert Warehouse(spark, output).replace("mart", spark.range(2)).count() == 2


def test_unlock_command_releases_lock_of_killed_run(spark, warehouse, output):
    warehouse.folder.write_marker(
        LOCK, {"holder": "killed", "until": "2999-01-01T00:00:00"}
    )
    assert main(["unlock", "--warehouse", output]) == 0
    assert warehouse.replace("mart", spark.range(1)).count() == 1


def test_run_cannot_write_after_losing_lock(spark, warehouse, output):
    with warehouse.exclusive(timedelta(0)), Warehouse(spark, output).exclusive(HOUR):
        with pytest.raises(ConcurrentRunError):
            warehouse.replace("mart", spark.range(1))
    assert not warehouse.tables


def test_unknown_table_raises_and_known_table_starts_empty(warehouse):
    assert warehouse.read("orders_raw").count() == 0
    with pytest.raises(KeyError):
        warehouse.read("nothing")


def test_merge_ranks_only_incoming_keys_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    merge_batch(
        warehouse,
        STOCK.upsert,
        make_versions_df(spark, (1, 1), (11, 1), (12, 5), (13, 1), (21, 1), (None, 1)),
    )
    old_files = set(warehouse.read("stock").inputFiles())
    with next_batch(warehouse, "job") as batch:
        update = STOCK.keep_latest(
            batch, make_versions_df(spark, (11, 2), (12, 4)), ["version"]
        )
        assert rows(update.before) == [(11, 1), (12, 5)]
        update.store()
    assert rows(warehouse.read("stock")) == [
        (None, 1),
        (1, 1),
        (11, 2),
        (12, 5),
        (13, 1),
        (21, 1),
    ]
    assert (
        len(old_files),
        len(old_files & set(warehouse.read("stock").inputFiles())),
    ) == (3, 2)


def test_upsert_can_empty_a_partition(spark, warehouse):
    merge_batch(
        warehouse, STOCK.upsert, make_versions_df(spark, (None, 1), (11, 1), (21, 1))
    )
    merge_batch(
        warehouse,
        STOCK.upsert,
        make_versions_df(spark, (None, 2)),
        make_versions_df(spark, (None, 0), (11, 0)),
    )
    assert rows(warehouse.read("stock")) == [(None, 2), (21, 1)]


def test_retry_of_partially_written_batch_applies_deltas_once(spark, warehouse):
    deltas_df = make_versions_df(spark, (1, 5), (11, 5))
    merge_batch(warehouse, STOCK.add, deltas_df)
    with pytest.raises(KeyboardInterrupt), next_batch(warehouse, "job") as batch:
        STOCK.add(batch, deltas_df.filter("id = 1")).store()
        raise KeyboardInterrupt
    merge_batch(warehouse, STOCK.add, deltas_df)
    assert rows(warehouse.read("stock"), "id", "version") == [(1, 10), (11, 10)]
    assert warehouse.expired_folders() == [batch.scratch]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, output, tmp_path):
    warehouse.replace("mart", spark.range(1).coalesce(1))
    (file_path,) = (
        Warehouse(spark, shutil.copytree(output, tmp_path / "backup"))
        .read("mart")
        .inputFiles()
    )
    assert "/backup/" in file_path


def test_materialize_writes_to_shared_dir(spark):
    (file_path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
