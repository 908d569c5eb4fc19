"""Incremental upserts into partitioned Parquet tables, at a cost that scales with the batch.

Only existing rows that match the batch's keys are re-ranked or re-aggregated. The other rows in the affected
partitions are copied without a shuffle, and all other partitions are left untouched.

An interrupted batch can simply be retried. Keeping the latest version and replacing a key's rows are already
idempotent. For additive merges, each row records the last batch applied to it, so a replayed batch is ignored.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from changelake.operators.latest import latest_per_key
from changelake.operators.lookup import broadcast_if_small, filter_by_keys
from changelake.session import create_local_df
from changelake.sources.warehouse import PART, STAGED, Warehouse

MAX_PARTITIONS = 4096
LAST_BATCH = "last_batch"

type Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """One batch of a job. It keeps the same ``number`` when retried."""

    warehouse: Warehouse
    number: int
    scratch: str


# Merges one batch of changes into the target tables.
type Merge = Callable[[Batch, DataFrame], object]


@contextmanager
def next_batch(
    warehouse: Warehouse, job: str, number: int | None = None
) -> Iterator[Batch]:
    """Yield batch ``number``, or the batch after the job's last committed one. Commit it if the block succeeds."""
    if number is None:
        number = warehouse.progress(job).get(LAST_BATCH, -1) + 1
    with warehouse.folder.scratch(STAGED) as scratch_dir:
        yield Batch(warehouse, number, warehouse.folder / scratch_dir)
        warehouse.note_progress(job, **{LAST_BATCH: number})


def id_range_partition_expr(column: str) -> str:
    """Return a SQL expression that partitions by id range.

    Ids are sequential and recent rows change most, so a batch touches few ranges. The number of ranges and their
    width both grow with the square root of the id count: a million ids give 32 ranges of up to 64,000, and ten
    billion give about 3,000 ranges of up to 6.4 million.
    """
    return f"floor(sqrt(abs(double({column}))) / 32)"


def day_range_partition_expr(column: str, days: int = 1) -> str:
    """Return a SQL expression that partitions into ranges of ``days`` days, for tables where recent days change most."""
    return f"unix_date(cast({column} as date)) div {days}"


@dataclass(frozen=True)
class MergeScope:
    """The ``keys`` of a batch and their partition ids (``parts``), which remain None until the table exists.

    A scope can be reused for any table with the same keys and partitioning.
    """

    keys: DataFrame
    parts: Collection[int] | None = None


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by ``split_by``, an integer SQL expression on the keys that must never change.

    The merge methods only build an ``Update``; nothing is written until ``Update.store`` is called.
    """

    name: str
    keys: tuple[str, ...]
    split_by: str

    @property
    def part(self) -> Column:
        return expr(f"coalesce(pmod({self.split_by}, {MAX_PARTITIONS}), 0)")

    def is_stored(self, warehouse: Warehouse) -> bool:
        return bool(warehouse.folder.glob(f"{self.name}.parquet/{PART}=*"))

    def reach(self, batch: Batch, source: DataFrame | MergeScope) -> MergeScope:
        """Resolve the partitions of the keys in ``source``, unless known. Collects at most ``MAX_PARTITIONS`` rows."""
        scope = (
            source
            if isinstance(source, MergeScope)
            else MergeScope(source.select(*self.keys))
        )
        if scope.parts is not None or not self.is_stored(batch.warehouse):
            return scope
        partition_counts = dict(scope.keys.groupBy(self.part).count().collect())
        return MergeScope(
            broadcast_if_small(scope.keys, sum(partition_counts.values())),
            list(partition_counts),
        )

    def upsert(
        self,
        batch: Batch,
        df: DataFrame,
        replacing: DataFrame | MergeScope | None = None,
    ) -> "Update":
        """Upsert ``df``, replacing the existing rows for its keys, or for the wider key set in ``replacing``."""
        warehouse = batch.warehouse
        scope = self.reach(batch, df if replacing is None else replacing)
        existing_partitions = set(
            warehouse.folder.glob(f"{self.name}.parquet/{PART}=*")
        )
        touched_partitions = sorted(
            existing_partitions
            & {
                f"{self.name}.parquet/{PART}={partition_id}"
                for partition_id in scope.parts or ()
            }
        )
        paths = [warehouse.folder / name for name in touched_partitions]
        spark = warehouse.spark
        existing_rows = (
            spark.read.schema(df.schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], df.schema)
        )
        return Update(
            self,
            batch,
            scope.keys,
            scope.parts,
            filter_by_keys(existing_rows, scope.keys),
            df,
            existing_rows,
            touched_partitions,
        )

    def fold(self, batch: Batch, changes: DataFrame, combine: Transform) -> "Update":
        """Merge ``changes`` with the existing rows for their keys using ``combine``, which must be idempotent on replay."""
        update = self.upsert(batch, changes)
        return replace(update, after=combine(update.before.unionByName(changes)))

    def keep_latest(
        self, batch: Batch, changes: DataFrame, order: Sequence[str]
    ) -> "Update":
        """Keep the latest version per key. Deletes remain as tombstones, so late-arriving changes cannot undo them."""
        return self.fold(
            batch, changes, lambda df: latest_per_key(df, self.keys, order)
        )

    def insert_new(self, batch: Batch, df: DataFrame) -> "Update":
        """Insert the rows of ``df`` whose keys are not in the table yet."""
        update = self.upsert(batch, df)
        new_rows = filter_by_keys(df, update.before.select(*self.keys), "left_anti")
        return replace(update, after=update.before.unionByName(new_rows))

    def accumulate(
        self,
        batch: Batch,
        changes: DataFrame,
        combine: Transform,
        scope: MergeScope | None = None,
    ) -> "Update":
        """Like ``fold``, for an additive ``combine`` that keeps a row for every key. A batch applies only once per key.

        Pass the ``scope`` of the changes if it can be determined before they are computed.
        """
        batch_number = lit(batch.number).cast("bigint")
        update = self.upsert(batch, changes.withColumn(LAST_BATCH, batch_number), scope)
        unapplied_changes = filter_by_keys(
            changes,
            update.before.filter(col(LAST_BATCH) == batch_number).select(*self.keys),
            "left_anti",
        )
        combined = combine(
            update.before.drop(LAST_BATCH).unionByName(unapplied_changes)
        )
        return replace(update, after=combined.withColumn(LAST_BATCH, batch_number))

    def add(self, batch: Batch, deltas: DataFrame) -> "Update":
        """Add ``deltas`` to the existing column values for their keys."""
        sums = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in deltas.dtypes
            if name not in self.keys
        ]
        return self.accumulate(
            batch, deltas, lambda df: df.groupBy(*self.keys).agg(*sums)
        )


@dataclass(frozen=True)
class Update:
    """A pending merge, holding the rows for a batch's ``keys`` both ``before`` and ``after`` it is applied.

    ``around`` holds all existing rows in the ``touched`` partitions.

    Store any updates derived from this one first: once this one is stored, a retry finds no difference.
    """

    table: KeyedTable
    batch: Batch
    keys: DataFrame
    parts: Collection[int] | None
    before: DataFrame
    after: DataFrame
    around: DataFrame
    touched: Sequence[str]

    @property
    def reach(self) -> MergeScope:
        return MergeScope(self.keys, self.parts)

    @property
    def is_idle(self) -> bool:
        return self.parts is not None and not self.parts

    def signed(self) -> DataFrame:
        """Return old rows with ``sign`` -1 and new rows with ``sign`` 1, so that a signed sum gives a total's delta."""
        return self.before.withColumn("sign", lit(-1)).unionByName(
            self.after.withColumn("sign", lit(1))
        )

    def moves(self, *columns: str) -> DataFrame:
        """Return the net changes as keys, ``columns`` and ``sign``, omitting rows where those columns are unchanged."""
        return (
            self.signed()
            .groupBy(*self.table.keys, *columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign <> 0")
        )

    def pinned(self) -> Self:
        """Materialize the old and new rows in the batch's scratch directory, so derived updates do not recompute them."""
        if self.is_idle:
            return replace(
                self,
                keys=self.around.select(*self.table.keys),
                before=self.around,
                after=self.around,
            )
        signed_rows = self.signed()
        path = f"{self.batch.scratch}/{self.table.name}"
        signed_rows.write.parquet(path)
        staged_rows = signed_rows.sparkSession.read.schema(signed_rows.schema).parquet(
            path
        )
        before, after = (
            staged_rows.filter(col("sign") == sign).drop("sign") for sign in (-1, 1)
        )
        return replace(
            self, keys=staged_rows.select(*self.table.keys), before=before, after=after
        )

    def store(self) -> None:
        if self.is_idle:
            return
        warehouse = self.batch.warehouse
        table_name = self.table.name
        old_files = {
            partition: warehouse.folder.glob(f"{partition}/*.parquet")
            for partition in self.touched
        }
        unchanged_rows = filter_by_keys(self.around, self.keys, "left_anti").withColumn(
            PART, self.table.part
        )
        changed_rows = self.after.withColumn(PART, self.table.part).hint(
            "rebalance", PART
        )
        warehouse.overwrite_parts(table_name, unchanged_rows.unionByName(changed_rows))

        # Spark does not overwrite partitions with no rows left, and readers need at least one file to infer the schema.
        stale_partitions = [
            partition
            for partition, files in old_files.items()
            if files and warehouse.folder.exists(files[0])
        ]
        for partition in (
            stale_partitions if self.table.is_stored(warehouse) else [f"{PART}=0"]
        ):
            empty_df = create_local_df(warehouse.spark, [], self.around.schema)
            warehouse.write_partition(
                table_name, partition.rpartition("/")[2], empty_df
            )
