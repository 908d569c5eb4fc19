"""Exact per-group percentiles without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from changelake.functions.times import floor_div
from changelake.operators.lookup import null_safe_join
from changelake.session import create_local_df

CONTAINS_POSITION_EXPR = "__below <= __position and __position < __below + __n"


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    bin_width: int,
    few_groups: bool = False,
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and ``percentile`` of a bigint column for each group.

    Rows with a null key or value are dropped. ``percentile`` is the value at zero-based position
    ``min(n - 1, floor(n * percent / 100))`` in ascending order, without interpolation. A coarse histogram
    locates the bin containing that position, and a histogram of that bin locates the value. Each task
    therefore processes a group's bins or the distinct values of one bin, never all of the group's rows.

    Set ``few_groups`` if the number of groups does not grow with the row count. This eagerly collects one
    row per group to identify its bin, so values in all other bins are filtered out before the shuffle.
    """
    partition_clause = f"partition by {', '.join(keys)}"
    non_null_df = df.dropna(subset=[*keys, value_col])
    bin_index = floor_div(col(value_col), bin_width)
    value_counts = (
        non_null_df.groupBy(*keys, value_col)
        .agg(count("*").alias("__n"))
        .withColumn("__bin", bin_index)
    )
    if few_groups:
        bins = _find_percentile_bins(
            non_null_df.withColumns({"__n": lit(1), "__bin": bin_index}),
            keys,
            value_col,
            percent,
        )
        bin_rows = bins.collect()
        value_counts = value_counts.filter(
            col("__bin").isin([row["__bin"] for row in bin_rows])
        )
        percentile_bins = broadcast(
            create_local_df(df.sparkSession, bin_rows, bins.schema)
        )
    else:
        percentile_bins = _find_percentile_bins(value_counts, keys, value_col, percent)
    # A regular join would push null filters into only one branch, making Spark compute ``value_counts`` twice.
    return (
        null_safe_join(value_counts, percentile_bins, [*keys, "__bin"])
        .selectExpr(
            "*",
            f"sum(__n) over ({partition_clause} order by {value_col}) - __n as __below",
        )
        .filter(CONTAINS_POSITION_EXPR)
        .selectExpr(*keys, "count", "mean", "max", f"{value_col} as percentile")
    )


def _find_percentile_bins(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return each group's statistics, the ``__bin`` containing its percentile, and the ``__position`` in that bin."""
    partition_clause = f"partition by {', '.join(keys)}"
    bin_aggs = (
        "sum(__n) as __n",
        f"sum(cast({value_col} as decimal(19, 0)) * __n) as __sum",
        f"max({value_col}) as __max",
    )
    return (
        value_counts.groupBy(*keys, "__bin")
        .agg(*map(expr, bin_aggs))
        .selectExpr(
            "*",
            f"sum(__n) over ({partition_clause}) as count",
            f"double(sum(__sum) over ({partition_clause})) / sum(__n) over ({partition_clause}) as mean",
            f"max(__max) over ({partition_clause}) as max",
            f"sum(__n) over ({partition_clause} order by __bin) - __n as __below",
        )
        .selectExpr("*", f"least(count - 1, count * {percent:d} div 100) as __position")
        .filter(CONTAINS_POSITION_EXPR)
        .selectExpr(
            *keys, "__bin", "count", "mean", "max", "__position - __below as __position"
        )
    )
