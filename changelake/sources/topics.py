"""CDC topics as streams of ``topic``, ``partition_id``, ``record_offset``, ``record_ts``, key and value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, unix_micros

from changelake.functions.envelope import to_change_rows, is_event, parse_envelopes
from changelake.functions.times import from_micros
from changelake.tables import SourceTable

# The shop's topics all start with "shop.".
TOPIC_PATTERN = r"shop\..*"

# Sort order for versions of a row within a topic: capture time, then partition and offset.
RECORD_ORDER = ("__ts_ms", "partition_id", "record_offset")

# Without this limit, a single task would read the entire backlog of a hot topic partition.
RECORDS_PER_TASK = 500_000


def subscribed(pattern: str = TOPIC_PATTERN) -> Column:
    """Return whether the full topic name matches ``pattern``, as in a Kafka pattern subscription."""
    return col("topic").rlike(rf"(?s)\A(?:{pattern})\z")


def topic_of(table: SourceTable) -> str:
    return f"shop.public.{table.name}"


def extract_table_name() -> Column:
    """Extract a record's table name from the last dot-separated segment of its topic."""
    return substring_index("topic", ".", -1)


def parse_table_envelopes(records: DataFrame, *tables: SourceTable) -> DataFrame:
    """Parse the envelopes of records on the given tables' topics, skipping tombstones (null values)."""
    is_table_record = (
        col("topic").isin(*map(topic_of, tables)) & col("record_value").isNotNull()
    )
    return parse_envelopes(records.filter(is_table_record), "record_value", tables)


def extract_topic_changes(envelopes: DataFrame, table: SourceTable) -> DataFrame:
    """Extract typed change rows, with the ``RECORD_ORDER`` columns, from ``parse_table_envelopes`` output."""
    return to_change_rows(
        envelopes.filter(is_event()), table, "partition_id", "record_offset"
    )


def build_kafka_options(
    servers: str, pattern: str = TOPIC_PATTERN, batch_size: int | None = None
) -> dict[str, str]:
    """Build Kafka source options that subscribe by pattern from the earliest offsets.

    The stream stays idle while no topic matches and discovers new topics automatically.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": pattern,
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": str(RECORDS_PER_TASK),
    }
    return options | ({"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {})


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        from_micros(unix_micros("timestamp")).alias("record_ts"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    pattern: str = TOPIC_PATTERN,
    batch_size: int | None = None,
) -> DataFrame:
    """Stream up to ``batch_size`` records per micro-batch. Requires Spark's Kafka connector on the classpath."""
    options = build_kafka_options(servers, pattern, batch_size)
    return from_kafka_rows(spark.readStream.format("kafka").options(**options).load())
