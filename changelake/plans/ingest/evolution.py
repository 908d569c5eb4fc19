"""Schema evolution: add new source fields to the change logs without rewriting existing rows.

Older log files lack the new columns, which read as null. Every subsequent ingest populates them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from changelake.errors import VerificationError
from changelake.functions.added_fields import COLUMN_TYPES, infer_value_type
from changelake.functions.envelope import with_field_names
from changelake.functions.per_table import dispatch_by_table, union_source_tables
from changelake.plans.ingest.load import (
    AddedColumns,
    added_columns,
    ingest,
    is_after_schema_evolution,
    read_stored_log,
)
from changelake.session import create_local_df
from changelake.sources.dataset import LOGS, open_warehouse, read_lake
from changelake.sources.lake import INGEST, Lake
from changelake.sources.warehouse import RUN_NO, Warehouse
from changelake.tables import INGEST_LOG, SourceTable

SCHEMA_CHANGES = "schema_changes"
COLUMN_NAME = r"\A[a-z][a-z0-9_]*\z"
# A run that would add more columns than this fails: it indicates that a source is encoding data in its field names.
MAX_NEW_COLUMNS = 1000
VALUE_COLUMNS = {
    "boolean": "flag_value",
    "bigint": "integer_value",
    "double": "number_value",
    "string": "text_value",
}


def classify_new_fields(lines: DataFrame, existing_columns: AddedColumns) -> DataFrame:
    """Return the ``outcome`` for each unknown field in a run's lines, and its ``column_type`` if it is added.

    A field already in ``existing_columns`` is reported again only if some new values are incompatible with its type.
    """
    declared_columns = dispatch_by_table(lambda table: lit(table.columns))
    candidates = lines.filter(size("fields") > 0).select(
        "table_name", "line", col("fields").alias("unknown")
    )
    # Recheck the field names: values are also extracted from malformed events, such as two concatenated JSON objects.
    drifted = with_field_names(candidates, "line").filter(
        size(array_except("fields", declared_columns)) > 0
    )
    field_stats = (
        drifted.select("table_name", explode("unknown").alias("field_name", "value"))
        .select(
            "table_name", "field_name", infer_value_type(col("value")).alias("kind")
        )
        .groupBy("table_name", "field_name")
        .agg(
            sort_array(collect_set("kind")).alias("value_types"),
            count("kind").alias("value_count"),
        )
    )
    existing_rows = [
        (table, name, COLUMN_TYPES[dtype])
        for table, columns in existing_columns.items()
        for name, dtype in columns.items()
    ]
    existing_fields = create_local_df(
        lines.sparkSession,
        existing_rows,
        "table_name string, field_name string, takes array<string>",
    )

    def all_types_in(accepted_types: Column) -> Column:
        return size(array_except("value_types", accepted_types)) == 0

    narrowest_type = coalesce(
        *(
            when(all_types_in(lit(accepted_types)), dtype)
            for dtype, accepted_types in COLUMN_TYPES.items()
        )
    )
    outcome = (
        when(isnotnull("takes"), "misfit_values")
        .when(
            ~col("field_name").rlike(COLUMN_NAME) | (col("field_name") == RUN_NO),
            "unusable_name",
        )
        .when(col("value_count") == 0, "always_null")
        .when(narrowest_type.isNull(), "no_common_type")
        .otherwise("added")
    )
    return (
        field_stats.join(existing_fields, ["table_name", "field_name"], "left")
        .filter(isnull("takes") | ~all_types_in(col("takes")))
        .withColumns(
            {
                "outcome": outcome,
                "column_type": when(outcome == "added", narrowest_type),
            }
        )
        .drop("takes")
    )


def ingest_with_schema_evolution(lake: Lake, warehouse: Warehouse) -> None:
    """Add the pending files' new fields to the log schemas, record each field's outcome, and load the files.

    New columns are committed together with the rows, so retrying an interrupted run resolves them again.
    """
    ingest(
        lake, warehouse, widen=lambda lines: _resolve_added_columns(warehouse, lines)
    )


def _resolve_added_columns(warehouse: Warehouse, lines: DataFrame) -> AddedColumns:
    """Record the outcome of each unknown field in a run's lines, and return all added columns, existing and new."""
    columns = added_columns(warehouse)
    run_no = warehouse.progress(INGEST).get("runs", 0) + 1
    schema_changes = warehouse.write_partition(
        SCHEMA_CHANGES, f"{RUN_NO}={run_no}", classify_new_fields(lines, columns)
    )
    new_fields = (
        schema_changes.dropna(subset="column_type")
        .orderBy("field_name")
        .take(MAX_NEW_COLUMNS + 1)
    )
    if len(new_fields) > MAX_NEW_COLUMNS:
        raise VerificationError(
            f"the pending files would add over {MAX_NEW_COLUMNS} columns; see {SCHEMA_CHANGES}"
        )
    for field in new_fields:
        columns.setdefault(field.table_name, {})[field.field_name] = field.column_type
    return columns


def unpivot_added_columns(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    """Unpivot a log's added columns to one row per non-null value, with each value in the column for its type."""

    def build_value_struct(name: str, dtype: str) -> Column:
        values = (
            col(name) if dtype == value_type else lit(None).cast(value_type)
            for value_type in VALUE_COLUMNS
        )
        return when(
            isnotnull(name), struct(lit(name), lit(dtype), *values).cast(struct_type)
        )

    value_fields = ", ".join(f"{name} {dtype}" for dtype, name in VALUE_COLUMNS.items())
    struct_type = f"struct<column_name string, column_type string, {value_fields}>"
    columns = added_columns(warehouse).get(table.name, {})
    value_structs = array(*(build_value_struct(*column) for column in columns.items()))
    evolved_rows = read_stored_log(warehouse, table).filter(
        is_after_schema_evolution(warehouse) if columns else lit(False)
    )
    return evolved_rows.select(
        "__seq", inline(array_compact(value_structs.cast(f"array<{struct_type}>")))
    )


def evolve_log_schemas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new lake files into the logs with schema evolution, and return the values in the added columns."""
    warehouse = open_warehouse(spark, data_dir, output, INGEST_LOG, *LOGS)
    ingest_with_schema_evolution(read_lake(spark, data_dir), warehouse)
    return union_source_tables(lambda table: unpivot_added_columns(warehouse, table))
