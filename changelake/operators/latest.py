"""Top-N ranking and deduplication to one version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last, row_number

from changelake.tables import VERSION_ORDER_COLUMNS


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_column``. Null keys form one group.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    return df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(col(rank_column) <= n)


def top_overall(
    df: DataFrame, order: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the global top ``n`` rows, numbered from 1. Only those rows go through the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order)))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER_COLUMNS
) -> DataFrame:
    """Return the latest row per key according to ``order``, treating nulls as the lowest values."""
    return top_per_key(
        df, keys, [desc_nulls_last(name) for name in order], 1, "__rank"
    ).drop("__rank")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER_COLUMNS
) -> DataFrame:
    """Return the earliest row per key according to ``order``, treating nulls as the lowest values."""
    return top_per_key(
        df, keys, [asc_nulls_first(name) for name in order], 1, "__rank"
    ).drop("__rank")


def live(changes: DataFrame) -> DataFrame:
    """Filter out delete events."""
    return changes.filter(~col("__deleted"))


def latest_state(
    change_log: DataFrame, key: str, apply_deletes: bool = False
) -> DataFrame:
    """Return the latest version of each key in a change log.

    By default deletes are ignored, so a deleted row keeps its last state and past sales still join to their
    orders, users and products. With ``apply_deletes`` the result mirrors the source table instead.
    """
    return (
        live(latest_per_key(change_log, [key]))
        if apply_deletes
        else latest_per_key(live(change_log), [key])
    )
