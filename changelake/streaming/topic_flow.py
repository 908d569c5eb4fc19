"""Streaming jobs over all of the shop's topics: deduplication, change rates and sessionization."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.envelope import (
    DELETE,
    INSERT,
    UPDATE,
    is_event,
    parse_envelopes,
)
from changelake.functions.times import (
    floor_div,
    from_millis,
    micros,
    duration_millis,
    to_micros,
)
from changelake.operators.merge import (
    LAST_BATCH,
    Batch,
    KeyedTable,
    day_range_partition_expr,
)
from changelake.sources.topics import subscribed, extract_table_name
from changelake.sources.warehouse import Warehouse
from changelake.streaming.runner import (
    process_available_records,
    start_merge_stream,
    start,
)

DISTINCT_RECORDS = "distinct_records"

CHANGE_RATES = KeyedTable(
    "change_rates",
    ("table_name", "window_start"),
    day_range_partition_expr("window_start", days=7),
)
RATE_WINDOW = timedelta(minutes=5)

TOPIC_SESSIONS = KeyedTable("topic_sessions", ("topic", "partition_id"), "crc32(topic)")
SESSION_GAP = timedelta(seconds=600)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch locally, since streaming deduplication shuffles all duplicates to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def start_deduplication(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate records by topic and value, and append them to a Parquet directory for downstream streams.

    The state holds a SHA-256 digest per value instead of the value, and never expires.
    """
    values = records.filter(subscribed() & col("record_value").isNotNull()).select(
        "topic", "record_value"
    )
    deduplicated = (
        deduplicate_within_batches(values)
        .withColumn("digest", unhex(sha2("record_value", 256)))
        .dropDuplicates(["topic", "digest"])
        .drop("digest")
    )
    writer = deduplicated.writeStream.format("parquet").option(
        "path", warehouse.folder / DISTINCT_RECORDS
    )
    return start(
        warehouse.spark, writer, warehouse.folder / "streams/deduplication", every
    )


def start_change_rates(
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    window: timedelta = RATE_WINDOW,
) -> StreamingQuery:
    """Count changes per table and tumbling event-time window, updating a window whenever one of its events arrives."""
    event_ms, op = col("ts_ms"), col("op")
    window_start = from_millis(event_ms - pmod(event_ms, lit(duration_millis(window))))
    rates = (
        parse_envelopes(records.filter(subscribed()), "record_value")
        .filter(is_event() & event_ms.isNotNull())
        .groupBy(
            extract_table_name().alias("table_name"), window_start.alias("window_start")
        )
        .agg(
            count("*").alias("event_count"),
            count_if(op == INSERT).alias("inserts"),
            count_if(op == UPDATE).alias("updates"),
            count_if(op == DELETE).alias("deletes"),
            F.max(floor_div(to_micros(col("record_ts")), 1000) - event_ms).alias(
                "max_delay_ms"
            ),
        )
    )

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        CHANGE_RATES.upsert(batch, batch_df).store()

    return start_merge_stream(
        "change_rates", rates, warehouse, merge_batch, every, stateful=True
    )


def compute_activity_spans(records: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate records into one span per topic partition and time bucket of length ``gap``.

    The records in a bucket always belong to the same session.
    """
    return (
        records.groupBy(
            *TOPIC_SESSIONS.keys,
            floor_div(to_micros(col("record_ts")), micros(gap)).alias("slot")
        )
        .agg(
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
            count("*").alias("record_count"),
        )
        .drop("slot")
    )


def join_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge the spans of each topic partition that overlap or are at most ``gap`` apart.

    A partition has at most two spans per time bucket, one stored and one new, regardless of its record count.
    """
    window_spec = Window.partitionBy(*TOPIC_SESSIONS.keys).orderBy("first_ts")
    previous_max_ts = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_silence", col("first_ts") > previous_max_ts + lit(gap))
        .withColumn("session", count_if("after_silence").over(window_spec))
        .groupBy(*TOPIC_SESSIONS.keys, "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("session")
    )


def start_topic_sessions(
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize the records of each topic partition. A late record may extend a session or merge two."""

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        TOPIC_SESSIONS.accumulate(
            batch, compute_activity_spans(batch_df, gap), partial(join_spans, gap=gap)
        ).store()

    record_timestamps = records.filter(subscribed()).select(
        *TOPIC_SESSIONS.keys, "record_ts"
    )
    return start_merge_stream(
        "topic_sessions", record_timestamps, warehouse, merge_batch, every
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once topics so that every change appears exactly once."""
    warehouse = process_available_records(spark, data_dir, output, start_deduplication)
    return spark.read.schema("topic string, record_value string").parquet(
        warehouse.folder / DISTINCT_RECORDS
    )


def stream_change_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count inserts, updates and deletes per table in five-minute event-time windows."""
    return process_available_records(spark, data_dir, output, start_change_rates).read(
        CHANGE_RATES.name
    )


def stream_topic_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track activity sessions per topic partition, so that long gaps reveal outages."""
    return (
        process_available_records(spark, data_dir, output, start_topic_sessions)
        .read(TOPIC_SESSIONS.name)
        .drop(LAST_BATCH)
    )
