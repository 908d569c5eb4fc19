"""A directory of plain Parquet tables, each at the fixed path ``<name>.parquet``, which any Parquet reader can open.

All table writes use Spark's writers. Jobs are idempotent, so they can be rerun after an interruption: a rerun
overwrites the same partitions, and completion is recorded in a marker file only after the writes succeed.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from changelake.errors import ConcurrentRunError, MissingTableError
from changelake.functions.per_table import union_all
from changelake.functions.times import utc_now
from changelake.session import to_struct_type, create_local_df
from changelake.sources.files import Folder
from changelake.tables import SCHEMAS

LOCK = "lock.json"
PROGRESS = "progress"
STAGED = "staged"
REPLACED = "replaced"
# Logs are partitioned by ingest run. After compaction, the base partition holds the rows that precede those runs.
RUN_NO = "run_no"
BASE_PARTITION = f"{RUN_NO}=0"
# Partition column of merge target tables. It is not part of their logical schema.
PART = "part"


class Warehouse:
    """Reads and writes the Parquet tables under ``root``.

    ``existing`` maps logs to external Parquet paths that hold their historical rows. These are read in place, never
    modified, and included until the log has its own base partition. Reading a missing ``required`` table fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        existing: Mapping[str, Sequence[str]] | None = None,
        required: Collection[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._existing = existing or {}
        self._required = required
        self._holder = uuid.uuid4().hex

    @property
    def tables(self) -> list[str]:
        """Names of the tables that have a data file or partition, plus those in ``existing``."""
        table_dirs = [
            name
            for name in self.folder.glob("*.parquet")
            if self.folder.glob(f"{name}/[!_.]*")
        ]
        return sorted(
            {*self._existing, *(name.removesuffix(".parquet") for name in table_dirs)}
        )

    def borrowed_paths(self, name: str) -> Sequence[str]:
        """Return the external paths that are still read as part of a table."""
        external_paths = self._existing.get(name, ())
        return (
            ()
            if external_paths and self.folder.exists(f"{name}.parquet/{BASE_PARTITION}")
            else external_paths
        )

    def paths(self, name: str) -> list[str]:
        external_paths = self.borrowed_paths(name)
        include_table_path = name in self._required or self.folder.exists(
            f"{name}.parquet"
        )
        return (
            [*external_paths, self._path(name)]
            if include_table_path
            else [*external_paths]
        )

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table's current contents. A table that was never written reads as empty if its schema is known."""
        paths = self.paths(name)
        if schema := schema or SCHEMAS.get(name):
            struct = to_struct_type(schema)
            # Disable partition discovery for external paths, since their rows belong to no run of this warehouse.
            dfs = [
                self.spark.read.schema(struct).parquet(
                    path, recursiveFileLookup=path != self._path(name)
                )
                for path in paths
            ]
            return union_all(
                df.select(*struct.names)
                for df in dfs or [create_local_df(self.spark, [], struct)]
            )
        if not paths:
            raise MissingTableError(f"no table {name} in {self.folder.path}")
        return self.spark.read.parquet(*paths).drop(PART)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back. Intended for derived tables that can be recomputed."""
        writer = self._writer(df, "overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).parquet(self._path(name))
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(df, "append").parquet(self._path(name))

    def write_partition(self, name: str, partition: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a single partition, such as ``run_no=7``, and read it back. A rerun overwrites it."""
        path = f"{self._path(name)}/{partition}"
        self._writer(df, "overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def overwrite_parts(
        self, name: str, df: DataFrame, partition_column: str = PART
    ) -> None:
        """Dynamically overwrite the partitions present in ``df``. Old data remains until the new data is written."""
        writer = self._writer(df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_column).parquet(self._path(name))

    def set_aside(self, name: str) -> None:
        """Archive a table under ``replaced``. It is not deleted, since it may be the only copy of its data."""
        self._require_unlocked()
        self._keep_replaced(f"{name}.parquet")

    def progress(self, job: str) -> dict[str, Any]:
        """Return the progress that a job recorded after its last completed step."""
        return self.folder.read_marker(f"{PROGRESS}/{job}.json")

    def note_progress(self, job: str, **values: Any) -> None:
        self._require_unlocked()
        self.folder.write_marker(f"{PROGRESS}/{job}.json", self.progress(job) | values)

    @contextmanager
    def exclusive(self, ttl: timedelta) -> Iterator[None]:
        """Hold an exclusive write lock during the block. A lock left by a crashed run expires after ``ttl``."""
        self._require_unlocked()
        self.unlock()
        with self.folder.holding(
            LOCK, {"holder": self._holder, "until": (utc_now() + ttl).isoformat()}
        ):
            yield

    def unlock(self) -> None:
        self._keep_replaced(LOCK)

    def expired_folders(self) -> list[str]:
        """List replaced tables and exports, and orphaned staging output.

        A retention job may delete these while no job is running.
        """
        dir_glob = f"{{{REPLACED},{STAGED}}}"
        return [
            self.folder / name
            for parent in ("", "*/")
            for name in self.folder.glob(f"{parent}{dir_glob}/*")
        ]

    def _path(self, name: str) -> str:
        return self.folder / f"{name}.parquet"

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        self._require_unlocked()
        return df.write.mode(mode)

    def _keep_replaced(self, name: str) -> None:
        if self.folder.exists(name):
            self.folder.move(name, f"{REPLACED}/{utc_now():%Y%m%d_%H%M%S_%f}-{name}")

    def _require_unlocked(self) -> None:
        lock = self.folder.read_marker(LOCK)
        if (
            lock
            and lock["holder"] != self._holder
            and datetime.fromisoformat(lock["until"]) > utc_now()
        ):
            raise ConcurrentRunError(
                f"another run holds {self.folder.path} until {lock['until']}"
            )
