"""Incrementally ingest new lake files into the five change logs.

Rows get a gapless ``__seq``, ordered by table, file name and line number. The cumulative sum runs only
over per-file row counts; each row then adds its position within the file to that file's offset.

Each run writes a ``run_no=<n>`` partition to the change logs, the quarantine and the ingest log. The run number
is committed only after all writes succeed, so a retry after an interruption overwrites the same partitions and
every file is loaded exactly once.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from changelake.errors import MalformedLineError
from changelake.functions.added_fields import (
    to_evolved_change_rows,
    with_unknown_fields,
)
from changelake.functions.envelope import MALFORMED, is_event, is_rejected
from changelake.functions.per_table import dispatch_by_table, union_all
from changelake.functions.times import EPOCH, micros, time_literal, utc_now
from changelake.operators.lookup import broadcast_if_small
from changelake.operators.timeline import with_cumulative_offsets
from changelake.plans.ingest.latency import compute_latency_stats
from changelake.session import cached, run_in_parallel, create_local_df
from changelake.sources.lake import INGEST, Lake, parse_lines, get_rejected_lines
from changelake.sources.warehouse import BASE_PARTITION, Warehouse
from changelake.tables import (
    INGEST_LOG,
    LATENCY_LOG,
    QUARANTINE,
    SCHEMAS,
    SOURCE_TABLES,
    SourceTable,
)

logger = logging.getLogger(__name__)

LOADED_TABLES = (*(table.log for table in SOURCE_TABLES), INGEST_LOG, QUARANTINE)

# Table name -> {column name: type} for columns added to its log beyond the fixed schema.
type AddedColumns = dict[str, dict[str, str]]
# Schema evolution callback: takes a run's parsed lines and returns the added columns to use from that run on.
type Widen = Callable[[DataFrame], AddedColumns]


class LinePosition(NamedTuple):
    object_name: str
    line_no: int


@dataclass
class LoadResult:
    """The output of an ingest run. Its sequence numbers start at ``seq_before + 1``."""

    run_no: int
    seq_before: int = 0
    file_count: int = 0
    row_counts: dict[str, int] = field(default_factory=dict)
    written: dict[str, DataFrame] = field(default_factory=dict)
    stopped_at: LinePosition | None = None
    added: AddedColumns = field(default_factory=dict)


def added_columns(warehouse: Warehouse) -> AddedColumns:
    """Return the columns added by schema evolution, excluding any that are now part of the fixed schemas."""
    recorded = warehouse.progress(INGEST).get("added_columns", {})
    return {
        table.name: {
            name: dtype
            for name, dtype in recorded[table.name].items()
            if name not in table.types
        }
        for table in SOURCE_TABLES
        if table.name in recorded
    }


def is_after_schema_evolution(warehouse: Warehouse) -> Column:
    """Match log rows that can have values in added columns. Parquet pushdown on ``__seq`` skips older rows."""
    evolution_seq = warehouse.progress(INGEST).get("widened_after")
    return lit(True) if evolution_seq is None else col("__seq") > evolution_seq


def get_stored_log_schema(warehouse: Warehouse, table: SourceTable) -> str:
    added_ddl = [
        f"`{name}` {dtype}"
        for name, dtype in added_columns(warehouse).get(table.name, {}).items()
    ]
    return ", ".join([table.log_schema, "__object string", *added_ddl])


def read_stored_log(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    """Read a change log with its added columns and source file (``__object``), which are null for seed rows."""
    return warehouse.read(table.log, get_stored_log_schema(warehouse, table))


def read_ingest_log(warehouse: Warehouse) -> DataFrame:
    """Read the ingest log with its per-file run metadata, which is null for seed entries."""
    return warehouse.read(
        INGEST_LOG,
        f"{SCHEMAS[INGEST_LOG]}, table_name string, rows_loaded bigint, run_no int",
    )


def read_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Read the ingest log, excluding entries from an uncommitted run."""
    return read_ingest_log(warehouse).filter(
        zeroifnull("run_no") <= warehouse.progress(INGEST).get("runs", 0)
    )


def last_seq(warehouse: Warehouse) -> int:
    """Return the highest committed sequence number. The logs are scanned only if it is not yet checkpointed."""
    if "last_seq" not in (progress := warehouse.progress(INGEST)):
        logs = [
            warehouse.read(table.log).select("__seq")
            for table in SOURCE_TABLES
            if warehouse.paths(table.log)
        ]
        # The logs share one increasing sequence, so the first log's maximum prunes all but the newest rows of the rest.
        progress["last_seq"] = _get_max_seq(logs[1:], known=_get_max_seq(logs[:1])) or 0
        warehouse.note_progress(INGEST, **progress)
    return progress["last_seq"]


def write_latency_log(
    warehouse: Warehouse, events: DataFrame, run_ts: datetime
) -> DataFrame:
    """Write latency statistics for ``events`` as of ``run_ts``, overwriting the partition for that timestamp."""
    stats = compute_latency_stats(
        events.withColumn("run_ts", time_literal(run_ts)), one_run=True
    )
    return warehouse.write_partition(
        LATENCY_LOG, f"run_micros={micros(run_ts - EPOCH)}", stats
    )


def ingest(
    lake: Lake,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    strict: bool = False,
    log_latency: bool = True,
    added: AddedColumns | None = None,
    widen: Widen | None = None,
) -> LoadResult:
    """Load every file not yet in the ingest log and quarantine rejected lines.

    A ``strict`` run instead stops at the first file with a malformed line: it commits all preceding
    files and raises ``MalformedLineError``. The next run resumes from the failed file.
    Disable ``log_latency`` when replaying old files, or the latency check will report a backlog.
    The ``added`` columns, or those returned by ``widen``, are populated by this run and all later ones.
    """
    apply_pending_renames(warehouse)
    pending = lake.pending(read_loaded_files(warehouse))
    previously_added = added_columns(warehouse)
    result = write_load(
        pending,
        warehouse,
        run_ts,
        strict,
        log_latency,
        added=added or previously_added,
        widen=widen,
    )
    updates = (
        {"last_seq": result.seq_before + sum(result.row_counts.values())}
        if result.file_count
        else {}
    )
    if result.file_count and result.added and not previously_added:
        updates["widened_after"] = result.seq_before
    warehouse.note_progress(
        INGEST,
        runs=result.run_no,
        lake_dir=lake.location,
        added_columns=result.added,
        **updates,
    )
    logger.info(
        "loaded %d files, rows per table: %s", result.file_count, result.row_counts
    )
    if result.stopped_at:
        raise MalformedLineError(*result.stopped_at)
    return result


def rebuild(lake: Lake, warehouse: Warehouse) -> LoadResult:
    """Rebuild the change logs, ingest log and quarantine from the files still in the lake, restarting ``__seq`` at 1.

    The next ingest completes an interrupted rebuild. Latency is not logged because reloaded changes are not late.
    """
    warehouse.note_progress(INGEST, discarding=True)
    return ingest(lake, warehouse, log_latency=False)


def write_load(
    objects: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    strict: bool = False,
    log_latency: bool = True,
    record_files: bool = True,
    added: AddedColumns | None = None,
    widen: Widen | None = None,
) -> LoadResult:
    """Write the next run's partitions from ``objects``, ending with the ingest log. The caller commits the run."""
    result = LoadResult(
        warehouse.progress(INGEST).get("runs", 0) + 1, added=added or {}
    )
    spark, run_ts, partition = (
        warehouse.spark,
        run_ts or utc_now(),
        f"run_no={result.run_no}",
    )
    for name in LOADED_TABLES:
        # Clear stale partitions: an interrupted attempt may have written to a table that gets no rows this time.
        if warehouse.folder.exists(f"{name}.parquet/{partition}"):
            warehouse.write_partition(
                name, partition, create_local_df(spark, [], SCHEMAS[name])
            )

    evolved_tables = [
        table.name for table in SOURCE_TABLES if widen or table.name in result.added
    ]
    with cached(_parse_lines_for_load(objects, evolved_tables)) as lines:
        if strict:
            lines, result.stopped_at = _truncate_at_first_malformed(lines)
        if widen:
            result.added = widen(lines)
        table_stats = _collect_table_stats(lines)
        if not table_stats:
            return result
        result.seq_before = last_seq(warehouse)
        result.file_count = sum(stats.files for stats in table_stats)
        result.row_counts = {
            stats.table_name: stats.events for stats in table_stats if stats.events
        }

        with cached(_compute_file_offsets(lines, result)) as files:
            events = lines.filter(is_event())
            offsets = broadcast_if_small(
                files, result.file_count + sum(stats.others for stats in table_stats)
            )

            def write_log(table: SourceTable) -> DataFrame:
                return warehouse.write_partition(
                    table.log,
                    partition,
                    _build_log_rows(events, offsets, table, result.added),
                )

            writers = {
                table.log: partial(write_log, table)
                for table in SOURCE_TABLES
                if table.name in result.row_counts
            }
            if any(stats.rejects for stats in table_stats):
                writers[QUARANTINE] = lambda: warehouse.write_partition(
                    QUARANTINE, partition, get_rejected_lines(lines)
                )
            if log_latency and result.row_counts:
                writers[LATENCY_LOG] = lambda: write_latency_log(
                    warehouse, events, run_ts
                )
            result.written = dict(
                zip(writers, run_in_parallel(spark, *writers.values()), strict=True)
            )
            if record_files:
                entries = files.drop("other_lines").withColumn(
                    "loaded_at", time_literal(run_ts)
                )
                warehouse.write_partition(INGEST_LOG, partition, entries)
    return result


def apply_pending_renames(warehouse: Warehouse) -> None:
    """Apply any outstanding directory renames recorded by a compaction, repair or rebuild."""
    progress = warehouse.progress(INGEST)
    if staging_dir := progress.get("compacted"):
        for table_dir in warehouse.folder.glob(f"{staging_dir}/*.parquet"):
            name = table_dir.rpartition("/")[2]
            warehouse.set_aside(name.removesuffix(".parquet"))
            warehouse.folder.move(table_dir, name)
        warehouse.note_progress(INGEST, compacted=None)
    if progress.get("discarding"):
        _discard_logs(warehouse)


def _discard_logs(warehouse: Warehouse) -> None:
    for name in LOADED_TABLES:
        warehouse.set_aside(name)
        if warehouse.paths(name):
            warehouse.write_partition(
                name,
                BASE_PARTITION,
                create_local_df(warehouse.spark, [], SCHEMAS[name]),
            )
    generation = warehouse.progress(INGEST).get("generation", 0) + 1
    warehouse.note_progress(
        INGEST, discarding=False, generation=generation, last_seq=0, widened_after=None
    )


def _get_max_seq(logs: list[DataFrame], known: int | None = None) -> int | None:
    """Return the maximum of ``known`` and ``__seq`` in ``logs``. Parquet skips row groups with none above ``known``."""
    if not logs:
        return known
    seq_filter = isnotnull("__seq") if known is None else col("__seq") > known
    max_row = union_all(logs).filter(seq_filter).orderBy(desc("__seq")).first()
    return max_row["__seq"] if max_row else known


def _parse_lines_for_load(objects: DataFrame, evolved_tables: list[str]) -> DataFrame:
    """Parse lines and extract unknown ``fields`` for events of ``evolved_tables``.

    Raw text is retained only for rejected lines and events with unknown fields.
    """

    def keep_raw_line_if(condition: Column) -> Column:
        return when(is_rejected() | condition, col("line")).alias("line")

    raw_line = keep_raw_line_if(is_event() & col("table_name").isin(evolved_tables))
    lines = parse_lines(objects).select(
        "table_name", "object_name", "line_no", "kind", "image", "op", "ts_ms", raw_line
    )
    return (
        with_unknown_fields(lines).withColumn(
            "line", keep_raw_line_if(size("fields") > 0)
        )
        if evolved_tables
        else lines
    )


def _truncate_at_first_malformed(
    lines: DataFrame,
) -> tuple[DataFrame, LinePosition | None]:
    """Return the lines of all files preceding the first malformed line in load order, and that line's position."""
    table_no = dispatch_by_table(lambda table: lit(SOURCE_TABLES.index(table)))
    first_malformed = (
        lines.filter(col("kind") == MALFORMED)
        .agg(F.min(struct(table_no, "object_name", "line_no")))
        .first()[0]
    )
    if first_malformed is None:
        return lines, None
    stop_table, stop_object, line_no = first_malformed
    is_earlier_file = (table_no < stop_table) | (
        (table_no == stop_table) & (col("object_name") < stop_object)
    )
    return lines.filter(is_earlier_file), LinePosition(stop_object, line_no)


def _collect_table_stats(lines: DataFrame) -> list[Row]:
    """Collect counts per table with new files (at most five rows). Empty files count too, as they have a line 1."""
    conditions = {
        "files": col("line_no") == 1,
        "events": is_event(),
        "others": ~is_event(),
        "rejects": is_rejected(),
    }
    return (
        lines.groupBy("table_name")
        .agg(*[count_if(cond).alias(name) for name, cond in conditions.items()])
        .collect()
    )


def _compute_file_offsets(lines: DataFrame, result: LoadResult) -> DataFrame:
    """Return the sequence offset and non-event line numbers of every file, including files with no events."""
    counts = (result.row_counts.get(table.name, 0) for table in SOURCE_TABLES)
    table_offsets = dict(
        zip(SOURCE_TABLES, accumulate(counts, initial=result.seq_before), strict=False)
    )
    files = lines.groupBy("table_name", "object_name").agg(
        count_if(is_event()).alias("rows_loaded"),
        collect_list(when(~is_event(), col("line_no"))).alias("other_lines"),
    )
    file_offsets = with_cumulative_offsets(
        files,
        ["table_name"],
        ["object_name"],
        result.file_count,
        seq_before=col("rows_loaded"),
    )
    return file_offsets.withColumn(
        "seq_before",
        dispatch_by_table(lambda table: lit(table_offsets[table])) + col("seq_before"),
    )


def _build_log_rows(
    events: DataFrame, file_offsets: DataFrame, table: SourceTable, added: AddedColumns
) -> DataFrame:
    """Build log rows without a sort: an event's position is its line number minus the preceding non-event lines."""
    table_events = events.filter(col("table_name") == table.name).join(
        file_offsets, ["table_name", "object_name"]
    )
    seq = expr(
        "seq_before + line_no - size(filter(other_lines, other -> other < line_no)) as __seq"
    )
    return to_evolved_change_rows(
        table_events,
        table,
        added.get(table.name, {}),
        seq,
        expr("object_name as __object"),
    )
