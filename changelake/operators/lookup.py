"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is small, otherwise let Spark decide. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``dimension`` of any size. Null keys never match.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise splits
    skewed fact partitions. AQE does not split a join that shares its partitioning with a window or an
    aggregation on the same key, as most of these joins would. A null-safe join avoids this because it is
    partitioned by derived expressions rather than by the plain join keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return null_safe_join(facts, dimension.dropna(subset=join_keys), join_keys, how)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys_df``. Use ``left_anti`` for unmatched rows."""
    return null_safe_join(df, keys_df, keys_df.columns, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys``, treating nulls as equal."""
    right_aliases = {key: f"__right_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
