"""Data quality checks. Each returns the rows that violate it, so an empty result is a pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from changelake.functions.money import to_money_decimal, item_amount
from changelake.functions.per_table import union_all
from changelake.operators.lookup import lookup_join
from changelake.plans.models.staging import read_staging_view
from changelake.sources.dataset import open_output
from changelake.tables import (
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SOURCE_TABLES,
    STATUSES,
    USERS,
    SourceTable,
)

# Source constraints other than primary keys. Each foreign key column has the same name as its parent's primary key.
UNIQUE_COLUMNS = ((USERS, "email"), (PRODUCTS, "sku"))
FOREIGN_KEYS = (
    (ORDERS, USERS),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (INVENTORY, PRODUCTS),
)

TOLERANCE_CENTS = 1


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of ``column`` with their row counts."""
    counts = rows.groupBy(col(column).alias("duplicate_value")).agg(
        count("*").alias("n_records")
    )
    return counts.filter("duplicate_value is not null and n_records > 1")


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    return rows.filter(col(column).isNull())


def unaccepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the non-null values that have no exact match in ``accepted``, with their row counts."""
    return (
        rows.filter(~col(column).isin(*accepted))
        .groupBy(column)
        .agg(count("*").alias("n_records"))
    )


def orphans(children: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Return child rows whose non-null foreign key ``column`` has no match in the same column of ``parents``."""
    return lookup_join(
        children.filter(col(column).isNotNull()),
        parents.select(column),
        column,
        "left_anti",
    )


def find_mismatched_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose total differs from their item total by more than a cent. Orders missing either total pass."""
    item_totals = items.groupBy("order_id").agg(
        F.sum(item_amount()).alias("items_total")
    )
    return (
        orders.join(item_totals, "order_id")
        .filter(
            F.abs(to_money_decimal("total_amount") - col("items_total")) * 100
            > TOLERANCE_CENTS
        )
        .select(
            "order_id",
            col("total_amount").alias("order_total"),
            col("items_total").cast("double"),
        )
    )


def count_nulls(rows: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and pass/fail status in a single scan."""
    null_counts = [count_if(isnull(name)).alias(name) for name in rows.columns]
    counts = rows.agg(count("*").alias("row_count"), *null_counts)
    status = when(col("null_rows") > 0, "fail").otherwise("pass")
    per_column = counts.unpivot("row_count", rows.columns, "column_name", "null_rows")
    return per_column.select(
        "column_name", "row_count", "null_rows", status.alias("status")
    )


def _label_violations(
    violations: DataFrame, table: SourceTable, column: str
) -> DataFrame:
    return violations.select(
        lit(table.view).alias("model"), lit(column).alias("column_name"), "*"
    )


def dq_unique(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the duplicate emails and SKUs in staging, which occur when a value is reused after a delete."""
    violations = union_all(
        _label_violations(
            repeated_values(read_staging_view(spark, data_dir, table), column),
            table,
            column,
        )
        for table, column in UNIQUE_COLUMNS
    )
    return open_output(spark, output).replace("dq_unique", violations)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every staging column. All source columns are NOT NULL."""
    return union_all(
        count_nulls(read_staging_view(spark, data_dir, table)).select(
            lit(table.view).alias("model"), "*"
        )
        for table in SOURCE_TABLES
    )


def dq_accepted_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the order statuses that are not among the five accepted values, with their counts."""
    violations = unaccepted_values(
        read_staging_view(spark, data_dir, ORDERS), "status", STATUSES
    )
    return open_output(spark, output).replace("dq_accepted_values", violations)


def dq_relationships(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check referential integrity for all four foreign keys and store the orphaned staging rows."""
    staging = {
        table: read_staging_view(spark, data_dir, table) for table in SOURCE_TABLES
    }

    def check_foreign_key(child: SourceTable, parent: SourceTable) -> DataFrame:
        child_keys = staging[child].select(col(child.key).alias("child_id"), parent.key)
        violations = orphans(child_keys, parent.key, staging[parent]).select(
            "child_id", col(parent.key).alias("missing_id")
        )
        return _label_violations(violations, child, parent.key)

    return open_output(spark, output).replace(
        "dq_relationships", union_all(check_foreign_key(*pair) for pair in FOREIGN_KEYS)
    )


def assert_order_total_matches_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the orders whose total differs from the sum of their items by more than one cent."""
    violations = find_mismatched_totals(
        read_staging_view(spark, data_dir, ORDERS),
        read_staging_view(spark, data_dir, ORDER_ITEMS),
    )
    return open_output(spark, output).replace("dq_order_totals", violations)
