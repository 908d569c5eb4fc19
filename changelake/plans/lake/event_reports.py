"""Reports on raw CDC events, read from the lake because the change logs omit unknown fields and before images."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    sha2,
    unhex,
    when,
)

from changelake.functions.envelope import UPDATE, with_field_names
from changelake.functions.per_table import dispatch_by_table, union_source_tables
from changelake.operators.latest import earliest_per_key
from changelake.operators.timeline import with_lag_values
from changelake.session import materialize
from changelake.sources.dataset import read_lake, read_logs, read_table
from changelake.sources.lake import lake_events, split_lines
from changelake.tables import INGEST_LOG, SourceTable


def row_id() -> Column:
    """Return the primary key of an event's row."""
    return dispatch_by_table(lambda table: col(f"image.{table.key}"))


def list_changed_columns(old_row: str, new_row: str) -> Column:
    """Return the sorted, comma-separated names of source columns whose typed values differ between two rows."""

    def name_if_changed(name: str) -> Column:
        return when(expr(f"{old_row}.{name} is distinct from {new_row}.{name}"), name)

    return dispatch_by_table(
        lambda table: concat_ws(",", *map(name_if_changed, sorted(table.columns)))
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Add ``row_id`` and drop events with a null primary key or capture timestamp."""
    return events.withColumn("row_id", row_id()).dropna(subset=["row_id", "ts_ms"])


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report fields absent from the table schema (``unknown``) and schema columns absent from rows (``missing``)."""
    expected = dispatch_by_table(lambda table: lit(table.columns))
    actual = col("fields")
    return (
        with_field_names(lines, "line")
        .withColumns(
            {
                "unknown": array_except(actual, expected),
                "missing": array_except(expected, actual),
            }
        )
        .unpivot(
            ["table_name", "object_name", "ts_ms"],
            ["unknown", "missing"],
            "drift",
            "names",
        )
        .withColumn("field_name", explode("names"))
        .groupBy("table_name", "field_name", "drift")
        .agg(
            count("*").alias("event_count"),
            count_distinct("object_name").alias("object_count"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def profile_updates(events: DataFrame) -> DataFrame:
    """Count updates and distinct keys per table and combination of changed columns."""
    return (
        events.filter((col("op") == UPDATE) & isnotnull("before") & isnotnull("after"))
        .select(
            "table_name",
            list_changed_columns("before", "after").alias("changed"),
            row_id().alias("row_id"),
        )
        .groupBy("table_name", "changed")
        .agg(
            count("*").alias("update_count"),
            count_distinct("row_id").alias("key_count"),
        )
    )


def find_change_gaps(events: DataFrame) -> DataFrame:
    """Find events whose before image differs from the key's previous after image, indicating a missing change."""
    key_cols = ["table_name", "row_id"]
    position_cols = ["object_name", "line_no"]
    digest = unhex(sha2("line", 256)).alias("digest")
    hashed = filter_valid_events(events).select(
        *key_cols, "ts_ms", *position_cols, "before", "after", digest
    )
    deduped = materialize(
        earliest_per_key(hashed, ["digest", "table_name"], position_cols).drop("digest")
    )
    return (
        with_lag_values(
            deduped,
            key_cols,
            ["ts_ms", *position_cols],
            previous=col("after"),
            previous_ts_ms=col("ts_ms"),
        )
        .filter(
            isnotnull("before")
            & isnotnull("previous")
            & (list_changed_columns("previous", "before") != "")
        )
        .select(*position_cols, *key_cols, "ts_ms", "previous_ts_ms")
    )


def find_load_mismatches(
    loaded_events: DataFrame, logs: Mapping[SourceTable, DataFrame]
) -> DataFrame:
    """Find changes whose record counts differ between the loaded lake files and the change logs.

    Changes found only in the logs are ignored, since old files expire from the lake.
    """
    key_cols = ["table_name", "row_id", "op", "ts_ms"]
    lake_df = filter_valid_events(loaded_events).select(
        *key_cols, lit(True).alias("in_lake")
    )
    log_df = union_source_tables(
        lambda table: logs[table]
        .select(table.key, "__op", "__ts_ms")
        .toDF(*key_cols[1:])
    )
    return (
        lake_df.unionByName(log_df.withColumn("in_lake", lit(False)))
        .groupBy(*key_cols)
        .agg(
            count_if("in_lake").alias("lake_count"),
            count_if(~col("in_lake")).alias("log_count"),
        )
        .filter("lake_count > 0 and lake_count <> log_count")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that the source has added or dropped, which the fixed log schemas would hide."""
    return detect_schema_drift(split_lines(read_lake(spark, data_dir).objects()))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which columns are modified by update events."""
    return profile_updates(lake_events(read_lake(spark, data_dir).objects()))


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes by comparing each event's before image with its key's previous after image."""
    return find_change_gaps(lake_events(read_lake(spark, data_dir).objects()))


def lake_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the files marked as loaded were ingested into the change logs exactly once."""
    ingest_log = read_table(spark, data_dir, INGEST_LOG)
    loaded_files = (
        read_lake(spark, data_dir)
        .objects()
        .join(ingest_log, "object_name", "left_semi")
    )
    return find_load_mismatches(lake_events(loaded_files), read_logs(spark, data_dir))
