"""Access to a data directory: a snapshot of the system's tables, each a file or directory ``<name>.parquet``.

Every job has an entry point ``(spark, data_dir)`` that treats such a directory as read-only input.
A warehouse can also be used as one. It exposes the lake it last ingested from, but has no topics.

Jobs that write data also take ``output``, their own warehouse directory. They resume from it when
given the same one again, and use a new directory when it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from changelake.session import spread, new_work_dir
from changelake.sources.files import Folder
from changelake.sources.lake import INGEST, FolderLake, Lake
from changelake.sources.warehouse import PROGRESS, Warehouse
from changelake.tables import (
    LAKE_OBJECTS,
    SCHEMAS,
    SOURCE_TABLES,
    TOPIC_RECORDS,
    SourceTable,
)

LOGS = tuple(table.log for table in SOURCE_TABLES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its predefined schema."""
    return _open_input(spark, data_dir).read(name, SCHEMAS[name])


def read_logs(spark: SparkSession, data_dir: str) -> dict[SourceTable, DataFrame]:
    """Read the five change logs from a data directory."""
    source = _open_input(spark, data_dir)
    return {table: source.read(table.log, table.log_schema) for table in SOURCE_TABLES}


def read_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Read a data directory's lake archive, or the lake directory that a warehouse ingests from."""
    source = _open_input(spark, data_dir)
    if lake_dir := source.progress(INGEST).get("lake_dir"):
        return FolderLake(spark, lake_dir)
    return Lake(spread(source.read(LAKE_OBJECTS), "object_name"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory; a glob pattern can also match a single file.
    return reader.parquet(_table_path(data_dir, f"{{{name}}}"))


def open_output(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the warehouse at ``output``, or a new one in the shared directory."""
    return Warehouse(spark, output or new_work_dir(spark))


def open_warehouse(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> Warehouse:
    """Open the warehouse at ``output``, reading ``tables`` from ``data_dir`` until it has its own copies."""
    source = _open_input(spark, data_dir)
    return Warehouse(
        spark,
        output or new_work_dir(spark),
        {name: source.paths(name) for name in tables},
    )


def _open_input(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open ``data_dir`` as input. Unwritten warehouse tables read as empty; any other table must exist to be read."""
    required = (
        (LAKE_OBJECTS, TOPIC_RECORDS)
        if Folder(spark, data_dir).exists(PROGRESS)
        else SCHEMAS
    )
    return Warehouse(spark, data_dir, required=required)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
