"""Helpers for running vectorized code on Arrow batches inside Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema

import changelake
from changelake.session import to_struct_type, new_work_dir
from changelake.sources.files import Folder

BATCH_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_initialized_sessions: weakref.WeakSet = weakref.WeakSet()


def to_valid_utf8(column: str | Column) -> Column:
    """Cast a column to a valid UTF-8 string, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_batch_columns(
    df: DataFrame, source: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to batches of ``source``.

    Nothing is shuffled, and only ``source`` leaves the JVM.
    """
    init_executors(df.sparkSession)
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()
        _release_memory()

    # Wrap the UDF in explode so that filter pushdown on its results cannot cause it to be evaluated twice.
    temp_col = unique_column_name(df, "results")
    with_results = df.withColumn(temp_col, explode(array(compute_results(source))))
    return with_results.withColumns(
        {field: col(temp_col)[field] for field in spark_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Pass each partition in size-bounded batches to ``func``, which yields the columns of ``schema``."""
    init_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def init_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once, and cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES * 7 // 8)
    if spark.sparkContext in _initialized_sessions:
        return
    package = Path(changelake.__file__).parent
    if sources := list(package.rglob("*.py")):
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sources:
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = Folder(spark, new_work_dir(spark))
        name = f"changelake-{Path(folder.path).name}.zip"
        folder.create(name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder / name)
    _initialized_sessions.add(spark.sparkContext)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path for use inside a task."""
    scheme = urlsplit(location).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(
        ARROW_SCHEMES.get(scheme, scheme) + location.removeprefix(scheme)
    )


def _split_batch[T: (pa.Array, pa.RecordBatch)](batch: T) -> Iterator[T]:
    if len(batch) <= 1 or batch.nbytes <= BATCH_BYTES:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks, so their pools would otherwise stay at peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
