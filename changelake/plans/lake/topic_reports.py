"""Reports on the CDC topics: topic-to-table routing and offset gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    inline,
    octet_length,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from changelake.functions.money import sum_or_zero
from changelake.operators.timeline import with_lag_values
from changelake.sources.dataset import read_table
from changelake.sources.topics import TOPIC_PATTERN, subscribed, extract_table_name
from changelake.tables import TOPIC_RECORDS

OFFSET_BLOCK_BITS = 12


def summarize_topic_routing(
    records: DataFrame, pattern: str = TOPIC_PATTERN
) -> DataFrame:
    """Report whether each topic matches ``pattern``, its target table, and the records and bytes it would land."""
    topic_stats = records.groupBy("topic").agg(
        count("*").alias("record_count"),
        count("record_value").alias("values"),
        sum_or_zero(octet_length("record_value")).alias("bytes"),
    )
    is_subscribed = subscribed(pattern)
    return topic_stats.select(
        "topic",
        is_subscribed.alias("subscribed"),
        when(is_subscribed, extract_table_name()).alias("table_name"),
        "record_count",
        (col("record_count") - col("values")).alias("null_values"),
        when(is_subscribed, col("values")).otherwise(0).alias("landed_count"),
        when(is_subscribed, col("bytes")).otherwise(0).alias("landed_bytes"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between the records of each topic partition.

    Offsets are grouped into blocks of 4,096, and each contiguous run in a block is reduced to its first
    and last offsets. Only these boundaries are sorted across the topic partition.
    """
    keys = ["topic", "partition_id"]
    block_records = col("seen")

    def is_boundary(record: Column, index: Column, step: int) -> Column:
        return ~get(block_records, index + step)["record_offset"].eqNullSafe(
            record["record_offset"] + step
        )

    def flag_boundaries(record: Column, index: Column) -> Column:
        return record.withField("starts", is_boundary(record, index, -1)).withField(
            "ends", is_boundary(record, index, 1)
        )

    flagged_records = transform(block_records, flag_boundaries)
    boundaries = (
        records.groupBy(*keys, shiftright("record_offset", OFFSET_BLOCK_BITS))
        .agg(
            sort_array(collect_set(struct("record_offset", "record_ts"))).alias("seen")
        )
        .select(
            *keys,
            inline(
                F.filter(
                    flagged_records, lambda record: record["starts"] | record["ends"]
                )
            ),
        )
    )
    offset = col("record_offset")
    prev_offset = col("lower_offset")
    return (
        with_lag_values(
            boundaries,
            keys,
            ["record_offset"],
            records,
            lower_offset=offset,
            before_ts=col("record_ts"),
        )
        .filter(col("starts") & (offset - prev_offset > 1))
        .select(
            *keys,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing_count"),
            "before_ts",
            col("record_ts").alias("after_ts"),
        )
    )


def route_topics(
    spark: SparkSession, data_dir: str, pattern: str = TOPIC_PATTERN
) -> DataFrame:
    """Show which topics the landing job subscribes to, with their target tables and data volumes."""
    return summarize_topic_routing(read_table(spark, data_dir, TOPIC_RECORDS), pattern)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that were never received, indicating lost changes."""
    return find_offset_gaps(read_table(spark, data_dir, TOPIC_RECORDS))
