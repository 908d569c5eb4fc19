"""Report how far each change log lags behind its source.

The quality gate only measures loaded changes, so it keeps passing while ingestion or landing is down.
This report measures the backlog of pending changes and shows which pipeline stage they are in.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from changelake.functions.envelope import is_event, parse_envelopes
from changelake.functions.per_table import union_source_tables, union_all
from changelake.functions.times import epoch_millis, from_millis
from changelake.plans.ingest.latency import LATENCY_LIMIT_SECONDS
from changelake.sources.dataset import read_lake, read_logs, read_table
from changelake.sources.lake import lake_events
from changelake.sources.topics import subscribed, extract_table_name
from changelake.tables import INGEST_LOG, SOURCE_TABLES, TOPIC_RECORDS, SourceTable


def compute_log_freshness(
    logs: Mapping[SourceTable, DataFrame],
    pending_objects: DataFrame,
    unlanded_records: DataFrame,
    as_of: datetime,
    limit_seconds: float = LATENCY_LIMIT_SECONDS,
) -> DataFrame:
    """Return each table's lake and topic backlog, and the age of its oldest pending change at ``as_of``.

    ``behind_seconds`` is 0 with no backlog. It is null if no pending change has a timestamp, which counts as stale.
    """
    routed = unlanded_records.filter(subscribed()).withColumn(
        "table_name", extract_table_name()
    )
    routed = routed.filter(
        col("table_name").isin([table.name for table in SOURCE_TABLES])
    )
    changes_by_stage = {
        "log": union_source_tables(
            lambda table: logs[table].withColumnRenamed("__ts_ms", "ts_ms")
        ),
        "lake": lake_events(pending_objects),
        "topic": parse_envelopes(
            routed.dropna(subset="record_value"), "record_value"
        ).filter(is_event()),
    }
    stage, event_ms = col("hop"), col("ts_ms")
    oldest_pending_ms = F.min(when(stage != "log", event_ms))
    age_seconds = (epoch_millis(as_of) - oldest_pending_ms) / 1e3
    lag_seconds = when(~bool_or(stage != "log") | (age_seconds < 0), 0.0).otherwise(
        age_seconds
    )
    return (
        union_all(
            changes.select("table_name", event_ms, lit(name).alias("hop"))
            for name, changes in changes_by_stage.items()
        )
        .groupBy("table_name")
        .agg(
            count_if(stage == "lake").alias("waiting_in_lake"),
            count_if(stage == "topic").alias("waiting_in_topic"),
            from_millis(F.max(when(stage == "log", event_ms))).alias("loaded_until"),
            from_millis(oldest_pending_ms).alias("oldest_waiting_at"),
            lag_seconds.alias("behind_seconds"),
            coalesce(lag_seconds > limit_seconds, lit(True)).alias("stale"),
        )
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 4, 12),
    limit_seconds: float = LATENCY_LIMIT_SECONDS,
) -> DataFrame:
    """Report each change log's lag at ``as_of`` and its backlog per pipeline stage."""
    pending = read_lake(spark, data_dir).pending(
        read_table(spark, data_dir, INGEST_LOG)
    )
    records = read_table(spark, data_dir, TOPIC_RECORDS)
    return compute_log_freshness(
        read_logs(spark, data_dir), pending, records, as_of, limit_seconds
    )
