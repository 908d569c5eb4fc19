"""CSV exports of the marts, for dashboards that cannot read the warehouse.

Files have stable names, starting at ``current/<mart>/<mart>-00000.csv``. A new export is staged, moved to ``next``
once complete, and then promoted to ``current``. If a run is interrupted, one of the two still holds a complete export.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_last

from changelake.functions.times import utc_now
from changelake.plans.models.build import build_marts
from changelake.plans.models.marts import DAILY_SALES, PRODUCT_SALES, USER_SUMMARY
from changelake.session import map_in_parallel
from changelake.sources.csv_files import read_csv, write_csv
from changelake.sources.dataset import LOGS, open_warehouse
from changelake.sources.files import Folder
from changelake.sources.warehouse import REPLACED, STAGED

EXPORTS = "exports"
CURRENT, NEXT = "current", "next"


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], export_dir: str
) -> str:
    """Export the three marts in the sort order their consumers expect, and return the export directory."""
    sort_orders = {
        DAILY_SALES: [asc_nulls_last("order_date")],
        PRODUCT_SALES: [desc_nulls_last("revenue"), asc("product_id")],
        USER_SUMMARY: [asc_nulls_last("user_id")],
    }
    folder = Folder(spark, export_dir)
    with replacing_export(folder) as temp_dir:

        def write_mart(mart: str) -> None:
            write_csv(
                marts[mart].orderBy(*sort_orders[mart]), folder / f"{temp_dir}/{mart}"
            )
            for index, part_file in enumerate(
                folder.glob(f"{temp_dir}/{mart}/part-*.csv")
            ):
                folder.move(
                    part_file, f"{temp_dir}/{NEXT}/{mart}/{mart}-{index:05d}.csv"
                )

        map_in_parallel(spark, write_mart, sort_orders)
    return folder / CURRENT


@contextmanager
def replacing_export(folder: Folder) -> Iterator[str]:
    """Yield a temporary directory and, on success, promote its ``NEXT`` subdirectory to the current export."""
    _promote_next_export(folder)
    with folder.scratch(STAGED) as temp_dir:
        yield temp_dir
        folder.move(f"{temp_dir}/{NEXT}", NEXT)
    _promote_next_export(folder)


def get_current_export_dir(spark: SparkSession, export_dir: str) -> str | None:
    """Return the directory of a complete export, or ``None`` if there is none."""
    folder = Folder(spark, export_dir)
    return next(
        (folder / name for name in (CURRENT, NEXT) if folder.exists(name)), None
    )


def _promote_next_export(folder: Folder) -> None:
    if folder.exists(NEXT):
        if folder.exists(CURRENT):
            folder.move(CURRENT, f"{REPLACED}/{utc_now():%Y%m%d_%H%M%S_%f}")
        folder.move(NEXT, CURRENT)


def export_marts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the marts, export them as CSV, and return the customer mart read back from the export."""
    warehouse = open_warehouse(spark, data_dir, output, *LOGS)
    marts = build_marts(warehouse)
    current_dir = export_marts(spark, marts, warehouse.folder / EXPORTS)
    return read_csv(spark, f"{current_dir}/{USER_SUMMARY}", marts[USER_SUMMARY].schema)
