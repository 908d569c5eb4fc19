"""Audits of change event delivery and its effect on the staging views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from changelake.functions.per_table import union_source_tables
from changelake.functions.times import date_from_millis, from_millis
from changelake.operators.latest import live
from changelake.operators.timeline import Timeline, transform_timelines
from changelake.sources.dataset import read_logs, read_table
from changelake.tables import VERSION_ORDER_COLUMNS, SourceTable


def find_unapplied_deletes(change_log: DataFrame, table: SourceTable) -> DataFrame:
    """Return keys whose latest change is a delete, with the earlier version still visible in staging."""
    version = struct(*VERSION_ORDER_COLUMNS)
    return (
        change_log.dropna(subset=table.key)
        .groupBy(col(table.key).alias("row_id"))
        .agg(
            F.max(when(col("__deleted"), version)).alias("deleted"),
            F.max(when(~col("__deleted"), version)).alias("shown"),
        )
        .filter("deleted > shown")
        .select(
            "row_id",
            col("deleted.__seq").alias("delete_seq"),
            from_millis(col("deleted.__ts_ms")).alias("deleted_at"),
            col("shown.__seq").alias("live_seq"),
        )
    )


def find_timestamp_conflicts(change_log: DataFrame, table: SourceTable) -> DataFrame:
    """Find keys with multiple distinct versions in the same millisecond. Duplicates do not count as conflicts."""
    return (
        live(change_log)
        .dropna(subset=[table.key, "__ts_ms"])
        .groupBy(*table.columns, "__ts_ms")
        .agg(count("*").alias("copies"), F.max("__seq").alias("__seq"))
        .groupBy(col(table.key).alias("row_id"), "__ts_ms")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.max("__seq").alias("winning_seq"),
        )
        .filter("version_count > 1")
    )


def count_duplicate_and_late_changes(
    logs: Mapping[SourceTable, DataFrame],
) -> DataFrame:
    """Count duplicates and late changes (loaded after a newer change to the same key) per table and day."""

    def deduplicate_changes(table: SourceTable) -> DataFrame:
        return (
            logs[table]
            .dropna(subset=[table.key, "__ts_ms"])
            .groupBy(*table.columns, "__op", "__ts_ms", "__deleted")
            .agg(F.min("__seq").alias("__seq"), count("*").alias("copies"))
            .select(col(table.key).alias("row_id"), "__seq", "__ts_ms", "copies")
        )

    def add_high_watermark(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.earlier(df, F.max, newest_ms=col("__ts_ms"))

    size_hint = union_source_tables(
        lambda table: logs[table].select(col(table.key).alias("row_id"))
    )
    lateness_ms = when(
        col("newest_ms") > col("__ts_ms"), col("newest_ms") - col("__ts_ms")
    )
    return (
        transform_timelines(
            union_source_tables(deduplicate_changes),
            ["table_name", "row_id"],
            ["__seq"],
            add_high_watermark,
            size_hint,
        )
        .groupBy("table_name", date_from_millis(col("__ts_ms")).alias("change_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("redelivered_count"),
            count(lateness_ms).alias("late_count"),
            F.max(lateness_ms).alias("max_lateness_ms"),
        )
    )


def deleted_keys_in_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows deleted at the source that remain in staging, and therefore in the marts."""
    return union_source_tables(
        lambda table: find_unapplied_deletes(
            read_table(spark, data_dir, table.log), table
        )
    )


def same_millisecond_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row versions with the same millisecond timestamp, where load order is the only tiebreaker."""
    return union_source_tables(
        lambda table: find_timestamp_conflicts(
            read_table(spark, data_dir, table.log), table
        )
    )


def late_and_redelivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and out-of-order changes per table and day."""
    return count_duplicate_and_late_changes(read_logs(spark, data_dir))
