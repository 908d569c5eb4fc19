"""Spark session setup and utilities shared by all jobs."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changelake.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # One batch run compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or build a tuned one. Job results do not depend on the tuning or the time zone."""
    if (
        master is None
        and settings is None
        and (active := SparkSession.getActiveSession())
    ):
        return active
    builder = SparkSession.builder.appName("changelake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is created and removed on exit.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="changelake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(Path(temp_dir.name).as_uri())
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory.

    Paths are grouped by application and can be deleted once that application has ended.
    """
    return f"{get_shared_dir(spark).rstrip('/')}/changelake-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they are computed only once.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(rows, new_work_dir(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for intermediate results, which are deleted if the block succeeds."""
    app_dir, _, _ = new_work_dir(spark).rpartition("/")
    folder = Folder(spark, app_dir)
    with folder.scratch("steps") as scratch_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, folder / f"{scratch_dir}/{uuid.uuid4().hex}"
        )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` only if it has so few partitions that most cores would be idle.

    Compressed JSON is far more expensive to process than its size on disk suggests.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is kept, so Spark can recover from executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_in_parallel[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run unrelated zero-argument actions concurrently using ``map_in_parallel``."""
    return map_in_parallel(spark, lambda action: action(), actions)


def to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which needs no Spark job or Python worker."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
