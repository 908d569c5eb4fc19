"""Write the CDC topics to the lake as JSON Lines files with exactly-once semantics.

A micro-batch of any size is written as ``raw/<table>/dt=<date>/<HHMMSS>_<micros>.jsonl`` files with consecutive
microsecond timestamps. The files are staged and listed in a manifest before the first is renamed into place.
A batch that is replayed after a restart finds the manifest and only completes the remaining renames.
"""

import logging
import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    split,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.times import EPOCH, micros
from changelake.session import cached, new_work_dir
from changelake.sources.dataset import stream_table
from changelake.sources.files import Folder
from changelake.sources.lake import FolderLake, Lake, object_name
from changelake.sources.topics import TOPIC_PATTERN, subscribed, extract_table_name
from changelake.streaming.runner import start
from changelake.tables import TOPIC_RECORDS

logger = logging.getLogger(__name__)

FLUSH_INTERVAL = "10 seconds"
LINES_PER_FILE = 50_000
BYTES_PER_FILE = 256 << 20
LAST_BATCH = "landing/last_batch.json"
LINE_ORDER = ("table_name", "topic", "partition_id", "record_offset")

# Spark pads part file numbers to five digits, and the file names must sort in numeric order.
MAX_WRITE_TASKS = 100_000
# Spark's directory name for an empty partition value, which here comes from a topic that ends in a dot.
UNNAMED_TABLE = "__HIVE_DEFAULT_PARTITION__"


class LandingWriter:
    """Writes the records of all topics that match ``pattern`` to ``lake_dir``, and stores its checkpoint there.

    Files are named by their write timestamp, which is always later than ``after``. Reading them in file name
    and line order yields each topic partition's records in offset order.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake_dir: str,
        pattern: str = TOPIC_PATTERN,
        lines_per_file: int = LINES_PER_FILE,
        after: datetime = datetime.min,
        bytes_per_file: int = BYTES_PER_FILE,
    ):
        self.spark = spark
        self.lake = Folder(spark, lake_dir)
        self.pattern, self.after = pattern, after
        self.lines_per_file = lines_per_file
        self.bytes_per_file = bytes_per_file

    def start(
        self, records: DataFrame, every: str | None = FLUSH_INTERVAL
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If it is None, write the available records and stop."""
        lines = (
            records.filter(subscribed(self.pattern) & col("record_value").isNotNull())
            .withColumn("table_name", extract_table_name())
            .select(
                *LINE_ORDER,
                "record_value",
                unix_micros(current_timestamp()).alias("batch_micros"),
            )
        )
        return start(
            self.spark,
            lines.writeStream.foreachBatch(self._land),
            self.lake / "landing/checkpoint",
            every,
        )

    def _land(self, lines: DataFrame, batch_id: int) -> None:
        with cached(lines), self.lake.scratch("landing/staged") as scratch_dir:
            max_bytes_expr = F.max(octet_length("record_value") + 1)
            line_count, max_line_bytes, batch_micros = lines.agg(
                count("*"), max_bytes_expr, F.max("batch_micros")
            ).first()
            if not line_count:
                return
            manifest = self.lake.read_marker(LAST_BATCH)
            if manifest.get("batch") != [batch_id, batch_micros]:
                files = self._stage(
                    lines, line_count, max_line_bytes, f"{scratch_dir}/lines"
                )
                next_free_micros = (
                    manifest["first_micros"] + len(manifest["files"]) if manifest else 0
                )
                first_micros = max(
                    batch_micros, micros(self.after - EPOCH) + 1, next_free_micros
                )
                manifest = {
                    "batch": [batch_id, batch_micros],
                    "first_micros": first_micros,
                    "files": files,
                }
                self.lake.write_marker(LAST_BATCH, manifest)
            self._publish(manifest["files"], manifest["first_micros"])
        logger.info("batch %d landed %d lines", batch_id, line_count)

    def _stage(
        self, lines: DataFrame, line_count: int, max_line_bytes: int, staging_dir: str
    ) -> list[str]:
        """Write the lines to ``staging_dir`` and return the file paths in order.

        Range partitioning preserves order while spreading a skewed topic partition, and even duplicates of a
        single record, across tasks.
        """
        num_tasks = min(math.ceil(line_count / self.lines_per_file), MAX_WRITE_TASKS)
        sorted_lines = (
            lines.withColumn("tie_break", monotonically_increasing_id())
            .repartitionByRange(num_tasks, *LINE_ORDER, "tie_break")
            .sortWithinPartitions(*LINE_ORDER)
        )
        lines_per_file = max(
            1, min(self.lines_per_file, self.bytes_per_file // max_line_bytes)
        )
        writer = sorted_lines.select("table_name", "record_value").write.partitionBy(
            "table_name"
        )
        writer.option("maxRecordsPerFile", lines_per_file).text(
            self.lake / staging_dir, compression="none"
        )
        return sorted(
            self.lake.glob(f"{staging_dir}/table_name=*/part-*"), key=_file_sort_key
        )

    def _publish(self, files: list[str], first_micros: int) -> None:
        for written_micros, file in enumerate(files, first_micros):
            if self.lake.exists(file):
                table_name = file.split("/")[-2].removeprefix("table_name=")
                self.lake.move(
                    file,
                    object_name(
                        table_name, EPOCH + timedelta(microseconds=written_micros)
                    ),
                )


def _file_sort_key(file: str) -> tuple[str, int]:
    """Return a key that sorts by table and task, then by the task's file counter, which may exceed three digits."""
    task_prefix, _, file_index = file.removesuffix(".txt").rpartition("c")
    return task_prefix, int(file_index)


def read_landed_lines(lake: Lake) -> DataFrame:
    """Return every line of the landed files exactly as received, with its table name and write date."""
    partition_value = col("table_name")
    unescaped = when(partition_value == UNNAMED_TABLE, "").otherwise(
        url_decode(replace(partition_value, lit("+"), lit("%2B")))
    )
    lines = split(left("content", length("content") - 1), "\n")
    return lake.all_objects().select(
        unescaped.alias("table_name"), "dt", explode(lines).alias("line")
    )


def land_topics_to_lake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = TOPIC_PATTERN,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write the shop's topics to the lake at ``output``, partitioned by table and date, and return all its lines."""
    lake_dir = output or new_work_dir(spark)
    records = stream_table(spark, data_dir, TOPIC_RECORDS, files_per_batch)
    LandingWriter(spark, lake_dir, pattern).start(
        records, every=None
    ).awaitTermination()
    return read_landed_lines(FolderLake(spark, lake_dir))
