"""The data lake: JSON Lines files named ``raw/<table>/dt=<date>/<HHMMSS>_<micros>.jsonl`` by write time.

The landing job keeps files small. Each file is read whole, which gives exact line numbers without a shuffle.
"""

import operator
import posixpath
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import cached_property, reduce
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    unix_micros,
)

from changelake.functions.envelope import (
    is_event,
    is_rejected,
    parse_envelopes,
    unpadded,
)
from changelake.functions.times import from_micros, from_millis, time_literal
from changelake.operators.lookup import MAX_BROADCAST_ROWS
from changelake.session import materialize, create_local_df
from changelake.sources.files import FileEntry, Folder
from changelake.tables import SOURCE_TABLES, SourceTable

# Name of the job whose progress marker includes the lake directory that a warehouse ingests from.
INGEST = "ingest"

WRITE_TIME_FORMAT = "dt=%Y-%m-%d/%H%M%S_%f"
FILE_GLOB = "*.jsonl"


def object_name(table_name: str, written_at: datetime) -> str:
    """Build the lake object name for a table and write time."""
    return f"raw/{table_name}/{written_at:{WRITE_TIME_FORMAT}}.jsonl"


class Lake:
    """A lake backed by a DataFrame of ``object_name``, ``uploaded_at`` and ``content``, such as an archive."""

    location: str | None = None

    def __init__(self, objects: DataFrame):
        self._objects = objects

    def __add__(self, other: "Lake") -> "Lake":
        return Lake(self._objects.unionByName(other._objects))

    def overlaid_with(self, other: "Lake") -> "Lake":
        """Return a new lake with the files of ``other`` upserted by ``object_name``."""
        return (
            Lake(self._objects.join(other._objects, "object_name", "left_anti")) + other
        )

    def uploaded_before(self, cutoff: datetime) -> "Lake":
        """Return a point-in-time view containing only the files uploaded before ``cutoff``."""
        return Lake(self._objects.filter(col("uploaded_at") < time_literal(cutoff)))

    def last_written_at(self) -> datetime:
        """Return the latest write time encoded in any file name, or ``datetime.min`` if there is none."""
        write_time = regexp_extract(
            "object_name", r"/(dt=\d{4}-\d\d-\d\d/\d{6}_\d{1,6})\.jsonl", 1
        )
        latest = self._objects.agg(F.max(write_time)).first()[0]
        return datetime.strptime(latest, WRITE_TIME_FORMAT) if latest else datetime.min

    def all_objects(self) -> DataFrame:
        """Return all files with ``table_name`` and ``dt`` parsed from the name. ``dt`` is null if unparseable."""
        return self._objects.withColumns(
            {
                "table_name": regexp_extract("object_name", r"^raw/([^/]+)/", 1),
                "dt": regexp_extract(
                    "object_name", r"^raw/[^/]+/dt=(\d{4}-\d\d-\d\d)/", 1
                ).try_cast("date"),
            }
        )

    def objects(self, tables: Iterable[SourceTable] = SOURCE_TABLES) -> DataFrame:
        """Return the files of the given tables."""
        return self.all_objects().filter(_is_in_table_folders(tables))

    def pending(
        self, ingest_log: DataFrame, tables: Iterable[SourceTable] = SOURCE_TABLES
    ) -> DataFrame:
        """Return the files that have not been ingested yet.

        Files can arrive long after the timestamp in their name, so they are tracked by name rather than time.
        Only the names are anti-joined with the log, and the result filters the scan. File contents are shuffled
        only when the backlog is too large to broadcast.
        """
        objects = self.objects(tables)
        names = objects.select("object_name").join(
            ingest_log, "object_name", "left_anti"
        )
        arrow_names = names.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if len(arrow_names) > MAX_BROADCAST_ROWS:
            return objects.join(materialize(names), "object_name", "left_semi")
        return objects.join(
            broadcast(names.sparkSession.createDataFrame(arrow_names)),
            "object_name",
            "left_semi",
        )


class FolderLake(Lake):
    """A lake backed by a directory. Its files, including empty ones, are listed once at construction."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._files = self._folder.files(f"raw/*/dt=*/{FILE_GLOB}")
        self.location = self._folder.path

    @cached_property
    def _objects(self) -> DataFrame:
        return self._read(self._files)

    def pending(
        self, ingest_log: DataFrame, tables: Iterable[SourceTable] = SOURCE_TABLES
    ) -> DataFrame:
        """Return pending files by anti-joining the listing with the log, so ingested files are never reopened."""
        new_files = (
            self._listing(self._files)
            .filter(_is_in_table_folders(tables))
            .join(ingest_log, "object_name", "left_anti")
        )
        return Lake(
            self._read([FileEntry(*row) for row in new_files.collect()])
        ).all_objects()

    def _listing(self, files: Sequence[FileEntry]) -> DataFrame:
        return create_local_df(
            self._spark, files, "object_name string, size bigint, modified_ms bigint"
        )

    def _read(self, files: Sequence[FileEntry]) -> DataFrame:
        """Read ``files`` as lake objects. A fully selected partition is passed to Spark as one directory path."""
        empty_objects = self._listing([file for file in files if not file.size]).select(
            "object_name",
            from_millis(col("modified_ms")).alias("uploaded_at"),
            lit("").alias("content"),
        )
        non_empty = [file.name for file in files if file.size]
        if not non_empty:
            return empty_objects
        selected = Counter(map(posixpath.dirname, non_empty))
        total = Counter(posixpath.dirname(f.name) for f in self._files)
        paths = {
            (
                dt_dir
                if selected[dt_dir := posixpath.dirname(name)] == total[dt_dir]
                else name
            )
            for name in non_empty
        }
        reader = self._spark.read.format("binaryFile").options(
            pathGlobFilter=FILE_GLOB, recursiveFileLookup=True
        )
        return _to_lake_objects(
            reader.load([self._folder / path for path in sorted(paths)])
        ).unionByName(empty_objects)


def overwrite_objects(objects: DataFrame, lake_dir: str) -> None:
    """Atomically overwrite each ``object_name`` file with its ``content``, ensuring a trailing newline."""
    folder = Folder(objects.sparkSession, lake_dir)
    with folder.scratch("_rewriting") as scratch:
        texts = objects.select(
            "object_name", regexp_replace("content", r"\n\z", "").alias("content")
        )
        # Write cost is per file, but Spark sizes tasks by bytes and would pack many small files into a few tasks.
        texts = texts.repartition(
            objects.sparkSession.sparkContext.defaultParallelism, "object_name"
        )
        write_temp_files = (
            _write_temp_files_local
            if folder.path.startswith("file:")
            else _write_temp_files_partitioned
        )
        folder.overwrite_all(write_temp_files(texts, folder, scratch))


def split_lines(objects: DataFrame) -> DataFrame:
    """Explode file contents into one row per ``line``, including blank lines, with a 1-based ``line_no``."""
    lines = objects.select(
        "*", posexplode(split("content", "\n")).alias("line_no", "line")
    ).drop("content")
    return lines.withColumn("line_no", col("line_no").cast("bigint") + 1)


def parse_lines(
    objects: DataFrame, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Parse files of ``tables`` into trimmed lines, each with its parsed envelope and ``kind``."""
    return parse_envelopes(split_lines(objects), "line", tables).withColumn(
        "line", unpadded(col("line"))
    )


def lake_events(
    objects: DataFrame, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Return the parsed lines that contain a change event."""
    return parse_lines(objects, tables).filter(is_event())


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that are neither events nor blank, as quarantine records."""
    rejected = lines.filter(is_rejected()).withColumnRenamed("kind", "reason")
    return rejected.select(
        "object_name", "line_no", "table_name", "reason", "line"
    ).hint("rebalance")


def _write_temp_files_partitioned(
    texts: DataFrame, folder: Folder, scratch: str
) -> dict[str, str]:
    """Write one file per object under ``scratch`` on any file system, and return the paths by ``object_name``."""
    texts.write.partitionBy("object_name").text(folder / f"{scratch}/files")
    temp_files = folder.glob(f"{scratch}/files/object_name=*/part-*")
    return {
        unquote(path.split("/")[-2].removeprefix("object_name=")): path
        for path in temp_files
    }


def _write_temp_files_local(
    texts: DataFrame, folder: Folder, scratch: str
) -> dict[str, str]:
    """Write files like ``_write_temp_files_partitioned``, but directly to a local or mounted disk.

    This bypasses Spark's writer, which spawns ``chmod`` three times per local file. Each task attempt uses
    unique file names, so only files from successful attempts are returned.
    """
    root = folder.path.removeprefix("file:")
    # Derive the file mode from the scratch directory, which has Hadoop's configured permissions.
    mode = Path(root, scratch).stat().st_mode & 0o666

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_files: dict[str, str] = {}
        for batch in batches:
            for name, content in zip(
                batch["object_name"].to_pylist(), batch["content"], strict=True
            ):
                temp_path = Path(
                    root,
                    temp_files.setdefault(name, f"{scratch}/part-{uuid.uuid4().hex}"),
                )
                with temp_path.open("ab") as file:
                    temp_path.chmod(mode)
                    file.writelines([content.as_py() or b"", b"\n"])
        if temp_files:
            yield pa.record_batch(
                {"object_name": list(temp_files), "draft": list(temp_files.values())}
            )

    encoded = texts.withColumn("content", col("content").cast("binary"))
    return dict(
        encoded.mapInArrow(
            write_partition, "object_name string, draft string"
        ).collect()
    )


def _is_in_table_folders(tables: Iterable[SourceTable]) -> Column:
    return reduce(
        operator.or_,
        [col("object_name").startswith(f"raw/{table.name}/") for table in tables],
    )


def _extract_object_name() -> Column:
    return regexp_extract("path", r".*/(raw/[^/]+/dt=.*)", 1)


def _to_lake_objects(files: DataFrame) -> DataFrame:
    return files.select(
        _extract_object_name().alias("object_name"),
        from_micros(unix_micros("modificationTime")).alias("uploaded_at"),
        col("content").cast("string"),
    )
