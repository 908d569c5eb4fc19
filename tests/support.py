"""Helpers for building small test inputs and comparing results."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from changelake.definitions import build_sql_query
from changelake.functions.times import EPOCH, epoch_millis, micros
from changelake.tables import SCHEMAS, SourceTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
SMALL_HOT_KEY_ROWS = "12"
NOON = datetime(2026, 4, 1, 12)
NOON_MS = epoch_millis(NOON)


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def append_table_file(
    data_dir: Path | str, table_name: str, records: Iterable[Mapping]
) -> None:
    """Append a Parquet file to a table in the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    for table_name in SCHEMAS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_change_log_rows(*changes: Mapping) -> list[dict]:
    """Build change log rows. By default they are not deleted, share one timestamp and are sequenced in input order."""
    return [
        {"__seq": seq, "__ts_ms": NOON_MS, "__deleted": False, **change}
        for seq, change in enumerate(changes, 1)
    ]


def make_dataframe(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def log(spark: SparkSession, table: SourceTable, *changes: Mapping) -> DataFrame:
    return make_dataframe(spark, table.log, make_change_log_rows(*changes))


def make_envelope(
    after: Mapping | None,
    before: Mapping | None = None,
    op: str = "c",
    ts_ms: int | None = NOON_MS,
) -> str:
    return to_json({"before": before, "after": after, "op": op, "ts_ms": ts_ms})


def to_json(value: object, **json_options: object) -> str:
    return json.dumps(
        value, default=lambda timestamp: micros(timestamp - EPOCH), **json_options
    )


def make_topic_record(
    topic: str,
    offset: int,
    value: str | None,
    record_ts: datetime = NOON,
    partition: int = 0,
) -> dict:
    return {
        "topic": topic,
        "partition_id": partition,
        "record_offset": offset,
        "record_ts": record_ts,
        "record_value": value,
    }


def write_lake_file(
    lake_dir: Path,
    table_name: str,
    file_number: int,
    *lines: str,
    day: str = "2026-04-01",
) -> str:
    """Write a JSON Lines file to the lake and return its object name."""
    object_name = f"raw/{table_name}/dt={day}/120000_{file_number:06d}.jsonl"
    put_object(lake_dir, object_name, "\n".join(lines))
    return object_name


def put_object(lake_dir: Path, object_name: str, content: str) -> None:
    (lake_dir / object_name).parent.mkdir(parents=True, exist_ok=True)
    (lake_dir / object_name).write_bytes(content.encode())


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    return sort_rows(result.select(*columns or "*").collect())


def sort_rows(found: Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, found), key=sort_key)


def query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a data directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as select * from '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], sort_rows(
            result.fetchall()
        )


def query_sql_definition(data_dir: str, name: str, columns: str = "*") -> list[tuple]:
    return query(data_dir, f"select {columns} from ({build_sql_query(name)})")[1]


def assert_matches_definition(result: DataFrame, data_dir: str, name: str) -> None:
    columns, expected = query(data_dir, build_sql_query(name))
    actual = rows(result)
    assert result.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(found: object, expected: object) -> bool:
    """Compare two values, allowing a floating-point tolerance far smaller than a cent."""
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-13, abs_tol=1e-12)
    return found == expected


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fail_after(monkeypatch, target, method_name, calls=1):
    """Patch a method to simulate a crash by raising ``OSError`` right after call number ``calls`` completes."""
    original = getattr(target, method_name)
    call_results = []

    def failing_wrapper(*args, **kwargs):
        call_results.append(original(*args, **kwargs))
        if len(call_results) == calls:
            raise OSError("stopped for the test")

    monkeypatch.setattr(target, method_name, failing_wrapper)


@contextmanager
def recorded_writes() -> Iterator[list[tuple[DataFrame, str]]]:
    """Record every DataFrame written as Parquet within the context, along with its physical plan."""
    writes, original = [], DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        writes.append((writer._df, get_physical_plan(writer._df)))
        original(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def scanned_rows(result: DataFrame) -> int:
    """Count the rows read by a collected DataFrame's file scans. AQE must be off, as it hides the scan nodes."""
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def get_shuffled_columns(result: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan."""
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    return {
        name
        for inputs in re.findall(r"\) Exchange\nInput.*", plan)
        for name in re.findall(r"(\w+)#", inputs)
    }


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
