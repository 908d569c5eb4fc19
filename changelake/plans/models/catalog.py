"""Publish a warehouse to the Spark catalog so that any SQL client of the metastore can query it.

Marts and violations are registered as external Parquet tables, and everything else as permanent views over fixed
paths. No data is copied and the entries reflect later runs, so only new tables require republishing. As with any
Parquet table, a session that read one before it was rewritten must run ``refresh table``.
"""

import logging

from changelake.errors import JobError
from changelake.plans.models.build import MARTS
from changelake.session import map_in_parallel
from changelake.sources.warehouse import Warehouse
from changelake.tables import SOURCE_TABLES, VERSION_ORDER_COLUMNS, SourceTable

logger = logging.getLogger(__name__)

LAYERS = RAW, STAGING, MART, VIOLATIONS, OPERATIONS = (
    "raw",
    "staging",
    "marts",
    "dq",
    "ops",
)


def publish(warehouse: Warehouse, prefix: str) -> list[str]:
    """Create or replace tables and views in one database ``<prefix>_<layer>`` per layer, and return their names."""
    spark = warehouse.spark
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logger.warning(
            "this session has no metastore, so the published names end with it"
        )
    for layer in LAYERS:
        spark.sql(f"create database if not exists {prefix}_{layer}")

    table_names = sorted({*warehouse.tables, *[table.log for table in SOURCE_TABLES]})
    qualified_names = {
        name: f"{prefix}_{_get_layer(name)}.{name}" for name in table_names
    }
    staging_sql = {
        f"{prefix}_{STAGING}.{table.view}": _build_latest_rows_sql(
            f"{prefix}_{RAW}.{table.log}", table
        )
        for table in SOURCE_TABLES
    }

    def register_in_catalog(name: str) -> None:
        if _get_layer(name) in (MART, VIOLATIONS):
            _register_table(warehouse, name, qualified_names[name])
        else:
            spark.sql(
                f"create or replace view {qualified_names[name]} as {_build_stored_table_sql(warehouse, name)}"
            )

    map_in_parallel(spark, register_in_catalog, table_names)
    map_in_parallel(
        spark,
        spark.sql,
        [
            f"create or replace view {name} as {query}"
            for name, query in staging_sql.items()
        ],
    )
    return [*qualified_names.values(), *staging_sql]


def _register_table(warehouse: Warehouse, name: str, qualified_name: str) -> None:
    """Register an external table, or refresh it if unchanged. Never drop a managed table, as that deletes its files."""
    spark, (path,), schema = (
        warehouse.spark,
        warehouse.paths(name),
        warehouse.read(name).schema,
    )
    description = f"{schema.simpleString()} at {path}"
    if spark.catalog.tableExists(qualified_name):
        existing_table = spark.catalog.getTable(qualified_name)
        if existing_table.description == description:
            spark.catalog.refreshTable(qualified_name)
            return
        if existing_table.tableType == "MANAGED":
            raise JobError(
                f"{qualified_name} is taken by a managed table; publish under another prefix"
            )
        spark.sql(
            f"drop {'view' if existing_table.tableType == 'VIEW' else 'table'} {qualified_name}"
        )
    spark.catalog.createTable(
        qualified_name, path, "parquet", schema, description, recursiveFileLookup="true"
    )


def _get_layer(name: str) -> str:
    if name in {table.log for table in SOURCE_TABLES}:
        return RAW
    if name in {mart.name for mart in MARTS}:
        return MART
    return VIOLATIONS if name.startswith("dq_") else OPERATIONS


def _build_stored_table_sql(warehouse: Warehouse, name: str) -> str:
    """Build a table's view query. Known tables expose only documented columns, as their seed data has no others."""
    dtypes = dict(warehouse.read(name).dtypes)
    columns = ", ".join(
        f"cast(`{column}` as {dtype}) as `{column}`" for column, dtype in dtypes.items()
    )
    selects = [
        f"select {columns} from parquet.`{path}`" for path in warehouse.paths(name)
    ]
    null_columns = ", ".join(
        f"cast(null as {dtype}) as `{column}`" for column, dtype in dtypes.items()
    )
    return " union all ".join(selects) or f"select {null_columns} where false"


def _build_latest_rows_sql(log_name: str, table: SourceTable) -> str:
    order_by = ", ".join(f"{name} desc nulls last" for name in VERSION_ORDER_COLUMNS)
    rank_expr = f"row_number() over (partition by {table.key} order by {order_by})"
    ranked_query = (
        f"select *, {rank_expr} as __rank from {log_name} where not __deleted"
    )
    return f"select {', '.join(table.columns)} from ({ranked_query}) where __rank = 1"
