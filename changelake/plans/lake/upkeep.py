"""Lake maintenance: ingestion backlog reporting, bad-record quarantine and small-file compaction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    posexplode,
    size,
    split,
    transform,
    when,
)

from changelake.errors import VerificationError
from changelake.functions.envelope import unpadded
from changelake.operators.timeline import with_cumulative_offsets
from changelake.session import cached
from changelake.sources.dataset import open_output, read_lake, read_table
from changelake.sources.lake import Lake, parse_lines, get_rejected_lines
from changelake.sources.warehouse import STAGED, Warehouse
from changelake.tables import INGEST_LOG

COMPACTED_LAKE = "compacted_lake"
LAKE_QUARANTINE = "lake_quarantine"
SEGMENT_BYTES = 256 << 20
PARTITION_COLUMNS = ["table_name", "dt"]


def extract_non_blank_lines() -> Column:
    """Split a file's content into an array of trimmed, non-blank lines."""
    return array_remove(transform(split("content", "\n"), unpadded), "")


def compute_file_stats(lake: Lake) -> DataFrame:
    """Count the bytes and non-blank lines of every file with a valid name, including those of unknown tables."""
    return (
        lake.all_objects()
        .dropna(subset="dt")
        .withColumns(
            {
                "byte_count": octet_length("content"),
                "line_count": size(extract_non_blank_lines()),
            }
        )
        .drop("content")
    )


def compute_partition_backlog(lake: Lake, ingest_log: DataFrame) -> DataFrame:
    """Compute each lake partition's size, pending file count and oldest pending upload time."""
    loaded_files = ingest_log.select("object_name", lit(True).alias("loaded"))
    is_pending = col("loaded").isNull()
    return (
        compute_file_stats(lake)
        .join(loaded_files, "object_name", "left")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("object_count"),
            F.sum("byte_count").alias("byte_count"),
            F.sum("line_count").alias("line_count"),
            count_if(is_pending).alias("pending_objects"),
            F.min(when(is_pending, col("uploaded_at"))).alias("oldest_pending_at"),
        )
    )


def compact_lake(
    lake: Lake, warehouse: Warehouse, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Compact each partition's files into Parquet segments that hold about ``segment_bytes`` of text each.

    ``line_no`` numbers a partition's lines in arrival order. The previous output is replaced only if
    the line count of every partition matches the source files, which are left in place.
    """
    with cached(compute_file_stats(lake)) as files, warehouse.folder.scratch(
        STAGED
    ) as temp_dir:
        file_offsets = with_cumulative_offsets(
            files,
            PARTITION_COLUMNS,
            ["object_name"],
            lines_before=col("line_count"),
            bytes_before=col("byte_count"),
        ).select(
            "object_name",
            "lines_before",
            expr(f"bytes_before div {segment_bytes:d}").alias("segment"),
        )
        lines = (
            lake.all_objects()
            .join(file_offsets, "object_name")
            .repartition(*PARTITION_COLUMNS, "segment")
            .select("*", posexplode(extract_non_blank_lines()).alias("place", "line"))
            .select(
                *PARTITION_COLUMNS,
                "segment",
                (col("lines_before") + col("place") + 1).alias("line_no"),
                "line",
            )
            .sortWithinPartitions(*PARTITION_COLUMNS, "segment", "line_no")
        )
        temp_warehouse = Warehouse(warehouse.spark, warehouse.folder / temp_dir)
        verify_line_counts(
            files,
            temp_warehouse.replace(
                COMPACTED_LAKE, lines, partition_by=[*PARTITION_COLUMNS, "segment"]
            ),
        )
        warehouse.set_aside(COMPACTED_LAKE)
        warehouse.folder.move(
            f"{temp_dir}/{COMPACTED_LAKE}.parquet", f"{COMPACTED_LAKE}.parquet"
        )
    return warehouse.read(COMPACTED_LAKE, lines.schema).drop("segment")


def verify_line_counts(files: DataFrame, compacted: DataFrame) -> None:
    """Raise ``VerificationError`` if any partition's compacted line count differs from that of its source files."""
    counts = files.select(*PARTITION_COLUMNS, "line_count").unionByName(
        compacted.select(*PARTITION_COLUMNS, lit(-1).alias("line_count"))
    )
    if (
        mismatch := counts.groupBy(*PARTITION_COLUMNS)
        .agg(F.sum("line_count").alias("lost"))
        .filter("lost <> 0")
        .first()
    ):
        raise VerificationError(
            f"compacting {mismatch.table_name} of {mismatch.dt} is off by {mismatch.lost} lines"
        )


def lake_partition_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's size and ingestion backlog by table and date."""
    return compute_partition_backlog(
        read_lake(spark, data_dir), read_table(spark, data_dir, INGEST_LOG)
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scan the lake for lines that do not parse into a row, and quarantine them with their location and reason."""
    rejected_lines = get_rejected_lines(
        parse_lines(read_lake(spark, data_dir).objects())
    )
    return open_output(spark, output).replace(LAKE_QUARANTINE, rejected_lines)


def compact_lake_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the lake's small files by table and date, and return the compacted lines."""
    return compact_lake(read_lake(spark, data_dir), open_output(spark, output))
