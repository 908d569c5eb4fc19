"""Erase the PII (email and name) of users deleted at the source from the log, the lake and the customer mart.

Data is overwritten in place, so no backup copy remains. Erasure does not modify the data used to select the users,
so an interrupted run can safely be rerun.
"""

import json
import logging
import re
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    pandas_udf,
    regexp_replace,
    struct,
    when,
)

from changelake.functions.envelope import MALFORMED, to_change_rows
from changelake.functions.per_table import union_all
from changelake.operators.latest import latest_per_key
from changelake.operators.lookup import lookup_join, filter_by_keys
from changelake.plans.ingest.load import (
    apply_pending_renames,
    read_loaded_files,
    get_stored_log_schema,
)
from changelake.plans.ingest.repair import REPAIRS, read_repairs
from changelake.plans.models.export_diff import get_diff_table_name
from changelake.plans.models.marts import USER_SUMMARY, user_summary
from changelake.plans.models.staging import build_staging_view
from changelake.session import materialize, scratch_tables, run_in_parallel
from changelake.sources.dataset import open_warehouse, read_lake
from changelake.sources.lake import (
    FolderLake,
    Lake,
    lake_events,
    overwrite_objects,
    parse_lines,
)
from changelake.sources.warehouse import RUN_NO, Warehouse
from changelake.tables import INGEST_LOG, ORDERS, USERS

logger = logging.getLogger(__name__)

PII_FIELDS = ("email", "full_name")
ERASED_USERS = "erased_users"
UNREADABLE_LINES = "erasure_unreadable_lines"
REWRITTEN_LAKE_DIR = "lake"


def find_deleted_users(log: DataFrame, pending_events: DataFrame) -> DataFrame:
    """Return the user IDs whose latest change is a delete. On timestamp ties, pending changes win over loaded ones."""
    changes = union_all(
        [log, to_change_rows(pending_events, USERS, "object_name", "line_no")]
    ).dropna(subset="user_id")
    latest_changes = latest_per_key(
        changes, ["user_id"], ["__ts_ms", "object_name", "line_no", "__seq"]
    )
    return latest_changes.where("__deleted").select("user_id")


def extract_user_row_images(lake: Lake) -> DataFrame:
    """Return the user ID, PII fields, file name and line number of every before and after image in the user files."""
    events = lake_events(lake.objects([USERS]), [USERS]).withColumnRenamed(
        "line_no", "position"
    )
    images = events.unpivot(
        ["object_name", "position"], ["before", "after"], "image", "fields"
    )
    field_paths = [f"fields.{name}" for name in ("user_id", *PII_FIELDS)]
    return images.where("fields is not null").select(
        "image", "object_name", "position", *field_paths
    )


def build_redacted_files(lake: Lake, users: DataFrame) -> DataFrame:
    """Return the name and redacted ``content`` of each file that still contains PII for ``users``."""
    pii_locations = _filter_rows_with_pii(extract_user_row_images(lake), users).groupBy(
        "object_name"
    )
    pii_locations = materialize(
        pii_locations.agg(collect_list(struct("position", "image")).alias("places"))
    )
    return (
        lake.objects([USERS])
        .join(pii_locations, "object_name")
        .select("object_name", _redact_content().alias("content"))
    )


def erase_from_log(warehouse: Warehouse, users: DataFrame) -> None:
    """Redact and rewrite the user log partitions with PII for ``users``. Rows with no run number go to partition 0."""
    log = warehouse.read(
        USERS.log, f"{get_stored_log_schema(warehouse, USERS)}, {RUN_NO} int"
    )
    affected_runs = (
        union_all([_filter_rows_with_pii(log, users), log.where(isnull(RUN_NO))])
        .select(RUN_NO)
        .distinct()
    )
    flagged = lookup_join(
        filter_by_keys(log, materialize(affected_runs)),
        users.withColumn("__erased", lit(True)),
        "user_id",
        "left",
    )
    redacted = flagged.withColumns(
        {name: when(isnull("__erased"), col(name)) for name in PII_FIELDS}
    )
    warehouse.overwrite_parts(
        USERS.log, redacted.drop("__erased").fillna(0, RUN_NO), RUN_NO
    )


def erase_from_repairs(warehouse: Warehouse, users: DataFrame) -> None:
    """Remove the PII fields of ``users`` from the flat JSON copies of log rows in the repairs table."""
    if warehouse.paths(REPAIRS):
        erased_keys = users.selectExpr(
            f"'{USERS.name}' as table_name", "user_id as row_id", "true as erased"
        )
        redacted_json = regexp_replace(
            "row_json", rf',"(?:{"|".join(PII_FIELDS)})":"(?:[^"\\]++|\\.)*+"', ""
        )
        updates = {
            "row_json": when(col("erased"), redacted_json).otherwise(col("row_json")),
            RUN_NO: lit(0),
        }
        flagged = lookup_join(
            read_repairs(warehouse), erased_keys, ["table_name", "row_id"], "left"
        )
        warehouse.overwrite_parts(
            REPAIRS, flagged.withColumns(updates).drop("erased"), RUN_NO
        )


def erase_from_export_diff(warehouse: Warehouse, users: DataFrame) -> None:
    """Null out the PII fields of ``users`` in the old and new customer rows of the latest export diff."""
    diff_table = get_diff_table_name(USER_SUMMARY)
    if diff_table not in warehouse.tables:
        return
    flagged = lookup_join(
        warehouse.read(diff_table),
        users.withColumn("__erased", lit(True)),
        "user_id",
        "left",
    )
    for side, field in product(("old", "new"), PII_FIELDS):
        flagged = flagged.withColumn(
            side, col(side).withField(field, when(isnull("__erased"), col(side)[field]))
        )
    with scratch_tables(warehouse.spark) as materialize_step:
        warehouse.replace(diff_table, materialize_step(flagged.drop("__erased")))


def erase_users(lake: Lake, warehouse: Warehouse, lake_dir: str) -> None:
    """Erase the PII of all deleted users. Redacted files are written to ``lake_dir``, usually the lake's own folder.

    Malformed lines cannot be searched, so their locations are stored in ``UNREADABLE_LINES`` for manual review.
    Exports, history tables, a compacted lake and expired folders are not modified: rebuild or delete them afterwards.
    """
    apply_pending_renames(warehouse)
    pending = lake_events(lake.pending(read_loaded_files(warehouse), [USERS]), [USERS])
    users = warehouse.replace(
        ERASED_USERS, find_deleted_users(warehouse.read(USERS.log), pending)
    )

    def erase_from_lake() -> None:
        malformed = parse_lines(lake.objects([USERS]), [USERS]).where(
            col("kind") == MALFORMED
        )
        if count := warehouse.replace(
            UNREADABLE_LINES, malformed.select("object_name", "line_no")
        ).count():
            logger.warning(
                "%d malformed lines may still hold personal data; see %s",
                count,
                UNREADABLE_LINES,
            )
        overwrite_objects(build_redacted_files(lake, users), lake_dir)

    def erase_from_tables() -> None:
        erase_from_log(warehouse, users)
        erase_from_repairs(warehouse, users)
        erase_from_export_diff(warehouse, users)
        staging_views = [
            build_staging_view(warehouse.read(table.log), table)
            for table in (USERS, ORDERS)
        ]
        warehouse.replace(USER_SUMMARY, user_summary(*staging_views))

    run_in_parallel(warehouse.spark, erase_from_lake, erase_from_tables)


def _filter_rows_with_pii(df: DataFrame, users: DataFrame) -> DataFrame:
    return lookup_join(
        df.dropna(how="all", subset=PII_FIELDS), users, "user_id", "left_semi"
    )


def _redact_content() -> Column:
    """Return a file's ``content`` with PII set to null in the row images listed in ``places``, otherwise unchanged.

    Re-serializing a line would reformat its numbers and escapes, so the values are replaced in the raw text.
    The helpers are nested so they are pickled by value and run on executors without this library installed.
    """

    def iter_field_spans(
        line: str, object_start: int
    ) -> Iterator[tuple[str, int, int]]:
        decode = json.JSONDecoder().raw_decode
        skip_separators = re.compile(r"[\s:,]*").match
        end = object_start + 1
        while line[start := skip_separators(line, end).end()] != "}":
            name, end = decode(line, start)
            _, end = decode(line, start := skip_separators(line, end).end())
            yield name, start, end

    def redact_file(content: str, line_numbers: list[int], images: list[str]) -> str:
        lines = content.split("\n")
        for line_no, image in zip(line_numbers, images, strict=True):
            line = lines[line_no - 1]
            image_start = next(
                start
                for name, start, _ in iter_field_spans(line, line.index("{"))
                if name == image
            )
            for name, start, end in reversed(list(iter_field_spans(line, image_start))):
                if name in PII_FIELDS:
                    line = f"{line[:start]}null{line[end:]}"
            lines[line_no - 1] = line
        return "\n".join(lines)

    @pandas_udf("string")
    def redact_files(
        contents: pd.Series, line_numbers: pd.Series, images: pd.Series
    ) -> pd.Series:
        return pd.Series(map(redact_file, contents, line_numbers, images), dtype=object)

    return redact_files("content", "places.position", "places.image")


def erase_deleted_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Erase the email and name of deleted users, then read back and return every user row in the log and the lake.

    ``data_dir`` is not modified. Redacted lake files are written to ``output``, where they overlay the originals.
    """
    warehouse = open_warehouse(
        spark, data_dir, output, INGEST_LOG, USERS.log, ORDERS.log
    )
    source = read_lake(spark, data_dir)
    lake_dir = warehouse.folder / REWRITTEN_LAKE_DIR
    erase_users(source.overlaid_with(FolderLake(spark, lake_dir)), warehouse, lake_dir)
    log_rows = warehouse.read(USERS.log).selectExpr(
        "'log' as image",
        f"'{USERS.log}' as object_name",
        "__seq as position",
        "user_id",
        *PII_FIELDS,
    )
    return log_rows.unionByName(
        extract_user_row_images(source.overlaid_with(FolderLake(spark, lake_dir)))
    )
