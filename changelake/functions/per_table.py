"""Helpers for applying the same logic to all five source tables."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from changelake.tables import SOURCE_TABLES, SourceTable


def dispatch_by_table(build_expr: Callable[[SourceTable], Column]) -> Column:
    """Evaluate only the expression that matches each row's ``table_name`` in a multi-table DataFrame."""
    return coalesce(
        *[
            when(col("table_name") == table.name, build_expr(table))
            for table in SOURCE_TABLES
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_source_tables(build_df: Callable[[SourceTable], DataFrame]) -> DataFrame:
    """Union one DataFrame per source table, adding ``table_name`` as the first column."""
    return union_all(
        build_df(table).select(lit(table.name).alias("table_name"), "*")
        for table in SOURCE_TABLES
    )
