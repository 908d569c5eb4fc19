"""Diff the marts against their last CSV export to find the rows that need to be re-uploaded."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from changelake.functions.times import epoch_millis
from changelake.plans.models.build import MARTS, build_marts
from changelake.plans.models.export import EXPORTS, get_current_export_dir, export_marts
from changelake.plans.models.marts import DAILY_SALES, PRODUCT_SALES, USER_SUMMARY
from changelake.plans.models.staging import build_staging_view
from changelake.session import map_in_parallel, materialize
from changelake.sources.csv_files import read_csv
from changelake.sources.dataset import LOGS, open_warehouse
from changelake.sources.warehouse import Warehouse
from changelake.tables import SOURCE_TABLES

MART_KEYS = {
    DAILY_SALES: "order_date",
    PRODUCT_SALES: "product_id",
    USER_SUMMARY: "user_id",
}
ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def get_diff_table_name(mart: str) -> str:
    return f"diff_{mart}"


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the ``change`` type, old and new rows, and ``changed_columns`` for each key whose rows differ.

    The join on ``key`` is null-safe. Empty string values are treated as null, since CSV cannot distinguish them.
    """
    values = {
        name: nullif(name, lit("")) if dtype == "string" else col(name)
        for name, dtype in new_df.dtypes
    }
    del values[key]
    row = struct(*(value.alias(name) for name, value in values.items()))
    before = old_df.select(key, row).toDF("old_key", "old")
    after = new_df.select(key, row).toDF("new_key", "new")
    change_type = (
        when(isnull("old"), ADDED).when(isnull("new"), REMOVED).otherwise(CHANGED)
    )
    changed_cols = concat_ws(
        ",",
        *(
            when(expr(f"old.{name} is distinct from new.{name}"), name)
            for name in values
        ),
    )
    return (
        before.join(after, expr("old_key <=> new_key"), "full")
        .filter("old is distinct from new")
        .select(
            coalesce("old_key", "new_key").alias(key),
            change_type.alias("change"),
            "old",
            "new",
            when(change_type == CHANGED, changed_cols).alias("changed_columns"),
        )
    )


def refresh_export(
    warehouse: Warehouse, marts: Mapping[str, DataFrame], export_dir: str
) -> dict[str, DataFrame]:
    """Write each mart's diff against the previous export to ``diff_<mart>``, then replace the export.

    If there is no previous export, every row is reported as added.
    """
    spark = warehouse.spark
    previous_dir = get_current_export_dir(spark, export_dir)

    def write_diff(name: str) -> DataFrame:
        new_df = marts[name]
        old_df = (
            read_csv(spark, f"{previous_dir}/{name}", new_df.schema)
            if previous_dir
            else new_df.limit(0)
        )
        return warehouse.replace(
            get_diff_table_name(name), diff_rows(old_df, new_df, MART_KEYS[name])
        )

    diffs = dict(
        zip(MART_KEYS, map_in_parallel(spark, write_diff, MART_KEYS), strict=True)
    )
    export_marts(spark, marts, export_dir)
    return diffs


def build_marts_as_of(warehouse: Warehouse, cutoff: datetime) -> dict[str, DataFrame]:
    """Build the marts from changes whose capture timestamp is before ``cutoff`` or null."""
    ts_filter = isnull("__ts_ms") | (col("__ts_ms") < epoch_millis(cutoff))
    views = {
        table.view: build_staging_view(
            warehouse.read(table.log).filter(ts_filter), table
        )
        for table in SOURCE_TABLES
    }
    marts = {
        mart.name: mart.define(*(views[name] for name in mart.inputs)) for mart in MARTS
    }
    return dict(
        zip(
            marts,
            map_in_parallel(warehouse.spark, materialize, marts.values()),
            strict=True,
        )
    )


def diff_mart_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline: datetime = datetime(2026, 3, 29),
) -> DataFrame:
    """Refresh the CSV export and return the products whose rows differ from the previous export.

    If ``output`` has no export yet, one is first created from the marts as of ``baseline``.
    """
    warehouse = open_warehouse(spark, data_dir, output, *LOGS)
    export_dir = warehouse.folder / EXPORTS
    if not get_current_export_dir(spark, export_dir):
        export_marts(spark, build_marts_as_of(warehouse, baseline), export_dir)
    return refresh_export(warehouse, build_marts(warehouse), export_dir)[
        PRODUCT_SALES
    ].selectExpr(
        "product_id",
        "change",
        "old.revenue as old_revenue",
        "new.revenue as new_revenue",
        "changed_columns",
    )
