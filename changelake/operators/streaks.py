"""Find streaks of consecutive rows that satisfy a condition (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from changelake.operators.timeline import Timeline, transform_timelines


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: Column,
    **measures: Column
) -> DataFrame:
    """Return one row per key and maximal streak where ``condition`` is true, with aggregated ``measures``.

    ``first``, ``last`` and ``ended_by`` are structs of the ``order`` columns from the streak's first row,
    its last row, and the row that ended it. ``ended_by`` is null for an ongoing streak.
    """
    sort_key = struct(*order)
    is_break = ~condition.eqNullSafe(True)

    def aggregate_streaks(subset_df: DataFrame, timeline: Timeline) -> DataFrame:
        subset_df = timeline.earlier(
            subset_df, F.max, __last_break=when(is_break, sort_key)
        )
        subset_df = timeline.following(subset_df, __next_break=when(is_break, sort_key))
        return (
            subset_df.filter(condition)
            .groupBy(*keys, "__last_break")
            .agg(
                F.min(sort_key).alias("first"),
                F.max(sort_key).alias("last"),
                F.max("__next_break").alias("ended_by"),
                *[measure.alias(name) for name, measure in measures.items()],
            )
            .drop("__last_break")
        )

    return transform_timelines(df, keys, order, aggregate_streaks)
