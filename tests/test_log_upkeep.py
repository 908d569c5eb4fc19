"""Tests for change log repair, schema evolution and erasure. All names, emails and malformed lines are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from changelake.cli import main
from changelake.plans.history.compaction import compact_logs
from changelake.plans.history.erasure import erase_deleted_users, erase_from_repairs
from changelake.plans.ingest.evolution import (
    unpivot_added_columns,
    evolve_log_schemas,
    ingest_with_schema_evolution,
)
from changelake.plans.ingest.load import ingest, last_seq, rebuild, read_stored_log
from changelake.plans.ingest.repair import REPAIRS, repair_logs_from_lake, read_repairs
from changelake.plans.models.export_diff import diff_mart_exports
from changelake.session import create_local_df
from changelake.sources.dataset import read_lake
from changelake.sources.lake import FolderLake, Lake, object_name
from changelake.sources.warehouse import BASE_PARTITION, Warehouse
from changelake.tables import USERS
from tests.support import (
    NOON,
    NOON_MS,
    make_envelope,
    fail_after,
    make_dataframe,
    make_change_log_rows,
    write_lake_file,
    rows,
    scanned_rows,
    write_data_dir,
)


def test_repair_recovers_from_failure_and_preserves_order_within_a_millisecond(
    spark, tmp_path, output, monkeypatch
):
    created = {"order_id": 1, "status": "CREATED"}
    paid = {"order_id": 1, "status": "PAID"}
    other = {"order_id": 2}
    name = object_name("orders", NOON)
    lines = [make_envelope(created), make_envelope(paid, op="u"), make_envelope(other)]
    data_dir = write_data_dir(
        tmp_path / "data",
        lake_objects=[
            {"object_name": name, "uploaded_at": NOON, "content": "\n".join(lines)}
        ],
        ingest_log=[{"object_name": name, "loaded_at": NOON}],
        orders_raw=make_change_log_rows(
            paid | {"__op": "u"},
            *[other | {"__op": "c"}] * 2,
            {"order_id": 3, "__op": "c"},
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_after(patch, Warehouse, "set_aside", calls=3)
        repair_logs_from_lake(spark, data_dir, output)
    expected = [
        ("appended", 5),
        ("appended", 6),
        ("appended", 7),
        ("removed", 1),
        ("removed", 2),
        ("removed", 3),
    ]
    for _ in range(2):
        assert (
            rows(repair_logs_from_lake(spark, data_dir, output), "action", "__seq")
            == expected
        )
    warehouse = Warehouse(spark, output)
    repaired_rows = rows(warehouse.read("orders_raw"), "__seq", "order_id", "status")
    assert repaired_rows == [
        (4, 3, None),
        (5, 1, "CREATED"),
        (6, 1, "PAID"),
        (7, 2, None),
    ]
    assert last_seq(warehouse) == 7
    assert (
        json.loads(read_repairs(warehouse).filter("__seq = 1").first().row_json)[
            "status"
        ]
        == "PAID"
    )


def test_schema_evolution_adds_columns_preserved_by_later_loads_and_compaction(
    spark, tmp_path, warehouse
):
    lake_dir = tmp_path / "lake"
    write_lake_file(lake_dir, "users", 1, make_envelope({"user_id": 1, "vip": True}))
    ingest(FolderLake(spark, str(lake_dir)), warehouse)
    first_fields = {
        "vip": False,
        "line": 2**63 - 1,
        "score": 1.0,
        "huge": 2**63,
        "op": "7",
        "mixed": 1,
        "run_no": 1,
    }
    second_fields = {
        "score": 2,
        "mixed": "1",
        "unset": None,
        "deep": {"a": 1},
        "Upper": 1,
        "end\n": 1,
    }
    write_lake_file(
        lake_dir,
        "users",
        2,
        make_envelope({"user_id": 2} | first_fields),
        make_envelope({}, {"user_id": 3} | second_fields),
    )
    for _ in range(2):
        ingest_with_schema_evolution(FolderLake(spark, str(lake_dir)), warehouse)
    outcomes = warehouse.read("schema_changes").selectExpr(
        "field_name", "coalesce(column_type, outcome) as outcome"
    )
    assert rows(outcomes) == [
        ("Upper", "unusable_name"),
        ("deep", "no_common_type"),
        ("end\n", "unusable_name"),
        ("huge", "double"),
        ("line", "bigint"),
        ("mixed", "no_common_type"),
        ("op", "string"),
        ("run_no", "unusable_name"),
        ("score", "double"),
        ("unset", "always_null"),
        ("vip", "boolean"),
    ]

    write_lake_file(
        lake_dir, "users", 3, make_envelope({"user_id": 4, "vip": True, "line": 1.5})
    )
    ingest(FolderLake(spark, str(lake_dir)), warehouse)
    compact_logs(warehouse, NOON)
    assert rows(
        read_stored_log(warehouse, USERS),
        "user_id",
        "vip",
        "line",
        "score",
        "huge",
        "op",
    ) == [
        (1, None, None, None, None, None),
        (2, False, 2**63 - 1, 1.0, 2.0**63, "7"),
        (3, None, None, 2.0, None, None),
        (4, True, None, None, None, None),
    ]


def test_schema_evolution_reads_each_pending_file_once(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    @udf
    def count_reads(content):
        read_count.add(1)
        return content

    file = {
        "object_name": object_name("users", NOON),
        "content": make_envelope({"user_id": 1, "vip": True}),
    }
    ingest_with_schema_evolution(
        Lake(
            make_dataframe(spark, "lake_objects", [file]).withColumn(
                "content", count_reads("content")
            )
        ),
        warehouse,
    )
    assert rows(read_stored_log(warehouse, USERS), "user_id", "vip") == [(1, True)]
    assert read_count.value == 1


def test_schema_evolution_infers_from_valid_events_and_populates_all_loaded_rows(
    spark, warehouse
):
    duplicate_line = make_envelope({"user_id": None, "level": 1})
    lines = [
        duplicate_line,
        f" \t{duplicate_line}\r",
        "",
        make_envelope({"user_id": 2}),
        make_envelope({"user_id": 3, "glued": 1}) * 2,
        make_envelope({"user_id": 4, "cut": 1})[:-1],
        make_envelope({"user_id": 5, "level": 5, "untimed": 1}, ts_ms="noon"),
        make_envelope({"user_id": 6}, {"user_id": 6, "level": 6, "dropped": 1}),
        make_envelope(None, {"user_id": 7, "level": 7}, "d"),
    ]
    contents = {"users": "\n".join(lines), "orders": "", "products": None}
    files = [
        {"object_name": object_name(table, NOON), "content": content}
        for table, content in contents.items()
    ]
    ingest_with_schema_evolution(
        Lake(make_dataframe(spark, "lake_objects", files)), warehouse
    )
    assert rows(
        warehouse.read("schema_changes"), "field_name", "outcome", "value_count"
    ) == [("level", "added", 3)]
    loaded_rows = rows(read_stored_log(warehouse, USERS), "__seq", "user_id", "level")
    assert loaded_rows == [
        (1, None, 1),
        (2, None, 1),
        (3, 2, None),
        (4, 5, 5),
        (5, 6, None),
        (6, 7, 7),
    ]
    assert rows(warehouse.read("quarantine"), "line_no", "line") == [
        (5, lines[4]),
        (6, lines[5]),
    ]


def test_unpivots_added_columns_without_scanning_older_rows(
    spark, tmp_path, warehouse, output
):
    def make_file(table: str, row: dict, second: int = 0) -> dict:
        return {
            "object_name": object_name(table, NOON.replace(second=second)),
            "content": make_envelope(row),
        }

    data_dir = write_data_dir(
        tmp_path / "data",
        lake_objects=[
            make_file("users", {"user_id": None, "vip": True}),
            make_file("orders", {"order_id": 1}),
        ],
        users_raw=make_change_log_rows(
            {"user_id": 1}, {"user_id": 1}, {"user_id": None}
        ),
    )
    for _ in range(2):
        result_df = evolve_log_schemas(spark, data_dir, output)
        assert result_df.collect() == [
            ("users", 4, "vip", "boolean", True, None, None, None)
        ]
        assert scanned_rows(result_df) == 1

    later_lake = Lake(
        make_dataframe(
            spark,
            "lake_objects",
            [make_file("users", {"user_id": 1, "level": 2}, second=1)],
        )
    )
    ingest_with_schema_evolution(later_lake, warehouse)
    assert rows(unpivot_added_columns(warehouse, USERS), "__seq", "column_name") == [
        (4, "vip"),
        (6, "level"),
    ]
    rebuild(read_lake(spark, data_dir) + later_lake, warehouse)
    assert rows(unpivot_added_columns(warehouse, USERS), "__seq", "column_name") == [
        (1, "vip"),
        (2, "level"),
    ]


def test_erasure_removes_pii_from_repair_audit_rows(spark, warehouse):
    row_json = (
        r'{"__seq":1,"email":"a@example.org","full_name":"A \"B\" \\","__op":"c"}'
    )
    repairs = [
        ("removed", table, 1, key, "c", 0, row_json)
        for table, key in [("orders", 1), ("users", 1), ("users", 2)]
    ]
    warehouse.write_partition(
        REPAIRS,
        BASE_PARTITION,
        create_local_df(spark, repairs, read_repairs(warehouse).schema),
    )
    erase_from_repairs(warehouse, create_local_df(spark, [(1,)], "user_id bigint"))
    assert [row[-1] for row in rows(read_repairs(warehouse))] == [
        row_json,
        '{"__seq":1,"__op":"c"}',
        row_json,
    ]


def test_erasure_removes_all_copies_of_pii_and_preserves_other_data(
    spark, tmp_path, warehouse, output
):
    lake_dir = tmp_path / "lake"
    deleted_user = {
        "user_id": 1,
        "note": {"email": "}"},
        "email": "gone@example.org",
        "full_name": 'Gone "G" Ghost',
    }
    recreated_user = {"user_id": 2, "email": "back@example.org"}

    def make_lines(row: dict) -> list[str]:
        key_update = make_envelope(recreated_user, row, "u", NOON_MS - 1)
        return [
            f" \t{make_envelope(row)}\r",
            "",
            "{cut",
            make_envelope(None, row, "d"),
            key_update,
            "",
        ]

    affected_file = write_lake_file(lake_dir, "users", 1, *make_lines(deleted_user))
    unaffected_file = write_lake_file(
        lake_dir, "users", 2, make_envelope(None, recreated_user, "d")
    )
    ingest(FolderLake(spark, str(lake_dir)), warehouse)
    write_lake_file(lake_dir, "users", 3, make_envelope(recreated_user))

    def get_mtimes() -> dict[Path, int]:
        files = [
            *lake_dir.rglob("*.jsonl"),
            *Path(output, "users_raw.parquet").rglob("part-*"),
        ]
        return {file: file.stat().st_mtime_ns for file in files}

    command = ["erase-users", "--lake", str(lake_dir), "--warehouse", output]
    mtimes_before = get_mtimes()
    assert main(command) == 0
    mtimes_after = get_mtimes()
    assert (
        mtimes_after[lake_dir / unaffected_file]
        == mtimes_before[lake_dir / unaffected_file]
    )
    assert (lake_dir / affected_file).read_bytes().decode().split("\n") == make_lines(
        deleted_user | {"email": None, "full_name": None}
    )
    assert (
        rows(warehouse.read("users_raw"), "user_id", "email")
        == [(1, None)] * 2 + [(2, recreated_user["email"])] * 2
    )
    assert rows(warehouse.read("mart_user_purchase_summary"), "user_id", "email") == [
        (1, None),
        (2, recreated_user["email"]),
    ]
    assert rows(warehouse.read("erased_users")) == [(1,)]
    assert rows(warehouse.read("erasure_unreadable_lines")) == [(affected_file, 3)]
    assert not [
        file
        for file in tmp_path.rglob("part-*")
        if "gone@" in str(pq.ParquetFile(file).read().to_pylist())
    ]
    assert main(command) == 0 and get_mtimes() == mtimes_after


def test_erasure_removes_pii_from_stored_export_diffs(
    spark, tmp_path, warehouse, output
):
    # Synthetic users. User 1 was updated after the previous export; users 1 and 2 are then deleted.
    users = [
        {"user_id": n, "email": f"{n}@example.org", "full_name": f"User {n}"}
        for n in (1, 2, 3)
    ]
    old_version = users[0] | {"__ts_ms": 0, "full_name": "Old"}
    deletes = [user | {"__deleted": True} for user in users[:2]]
    data_dir = write_data_dir(
        tmp_path / "data", users_raw=make_change_log_rows(old_version, *users, *deletes)
    )
    diff_mart_exports(spark, data_dir, output)
    erase_deleted_users(spark, data_dir, output)
    diff_df = warehouse.read("diff_mart_user_purchase_summary")
    assert rows(
        diff_df,
        "user_id",
        "change",
        "old.email",
        "old.full_name",
        "new.email",
        "new.full_name",
    ) == [
        (1, "changed", None, None, None, None),
        (2, "added", None, None, None, None),
        (3, "added", None, None, "3@example.org", "User 3"),
    ]
    assert rows(diff_df.filter("old is null"), "user_id") == [(2,), (3,)]
