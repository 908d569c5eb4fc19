"""Skew-tolerant window operations per key: lag, lead and running aggregates.

A regular window sorts all rows of a key in one task. ``transform_timelines`` uses regular windows
for non-skewed keys, at the cost of one shuffle. Hot keys are range-partitioned into slices that
are processed in parallel, and only boundary rows are combined across slices. Both paths produce
the same result, so approximate hot key detection does not affect correctness.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    spark_partition_id,
    when,
)

from changelake.operators.lookup import filter_by_keys

# Session config: the row count above which a key is split across multiple tasks.
HOT_KEY_ROWS_CONF = "spark.changelake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Cap the hot key list because it is broadcast. Keys beyond the cap are the smallest, each with
# less than 1/MAX_HOT_KEYS of the rows, and fall back to a regular window.
MAX_HOT_KEYS = 100_000
SAMPLES_PER_HOT_KEY = 100
SLICES_PER_PARTITION = 4

type Aggregate = Callable[[Column], Column]
type SizeHint = DataFrame | int | None


def last_known(value: Column) -> Column:
    """Return the last non-null value. Intended as an aggregate for ``Timeline.earlier``."""
    return last(value, ignorenulls=True)


class Timeline:
    """Window operations per key in ascending order, nulls first. Each method adds one column per keyword argument."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = keys, order

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add values from the previous row, or null for a key's first row."""
        return self._shift(df, lag, values)

    def following(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add values from the next row, or null for a key's last row."""
        return self._shift(df, lead, values)

    def earlier(self, df: DataFrame, agg_fn: Aggregate, **values: Column) -> DataFrame:
        """Apply ``F.sum``, ``F.min``, ``F.max`` or ``last_known`` over all preceding rows; null if there are none."""
        preceding_window = self._window().rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: agg_fn(value).over(preceding_window)
                for name, value in values.items()
            }
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _shift(
        self, df: DataFrame, shift_fn: Aggregate, values: dict[str, Column]
    ) -> DataFrame:
        return df.withColumns(
            {
                name: shift_fn(value).over(self._window())
                for name, value in values.items()
            }
        )


class SlicedTimeline(Timeline):
    """A ``Timeline`` for range-partitioned rows whose ``__slice`` increases with the sort order.

    Each method first runs within each slice. A second window over a key's boundary rows, at most two per
    slice, then propagates values across slices. No join is needed, so the result does not depend on two
    branches of the query plan producing the same slice boundaries.
    """

    def earlier(self, df: DataFrame, agg_fn: Aggregate, **values: Column) -> DataFrame:
        is_first = col("__first")
        full_slice_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prior_slices_window = (
            self._meeting_of(is_first)
            .orderBy("__slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_window = Window.partitionBy(*self.keys, "__slice").orderBy(
            is_first.desc(), *self.order
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        # Aggregate each slice.
        slice_aggs = {
            name: agg_fn(value).over(full_slice_window)
            for name, value in values.items()
        }
        # Seed each slice's first row with the aggregate of all preceding slices.
        prefix_aggs = {
            name: agg_fn(when(is_first, col(name))).over(prior_slices_window)
            for name in values
        }
        # Each remaining row contributes the previous row's value.
        increments = {
            name: when(is_first, col(name)).otherwise(lag(value).over(slice_window))
            for name, value in values.items()
        }
        running_aggs = {name: agg_fn(col(name)).over(running_window) for name in values}
        df = df.withColumns({"__first": self._lacks(lag), **slice_aggs})
        return (
            df.withColumns(prefix_aggs)
            .withColumns(increments)
            .withColumns(running_aggs)
            .drop("__first")
        )

    def _shift(
        self, df: DataFrame, shift_fn: Aggregate, values: dict[str, Column]
    ) -> DataFrame:
        boundary_flags = {
            "__first": self._lacks(lag),
            "__last": self._lacks(lead),
            "__at_edge": self._lacks(shift_fn),
        }
        boundary_window = self._meeting_of(col("__first") | col("__last")).orderBy(
            "__slice", "__last"
        )
        within_slice = {
            name: shift_fn(value).over(self._window()) for name, value in values.items()
        }
        across_slices = {
            name: when(
                col("__at_edge"), shift_fn(value).over(boundary_window)
            ).otherwise(col(name))
            for name, value in values.items()
        }
        return (
            df.withColumns(boundary_flags | within_slice)
            .withColumns(across_slices)
            .drop(*boundary_flags)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "__slice").orderBy(*self.order)

    def _lacks(self, shift_fn: Aggregate) -> Column:
        """Return whether the row is at its slice's boundary in the direction of ``shift_fn``."""
        return shift_fn(col("__slice")).over(self._window()).isNull()

    def _meeting_of(self, is_boundary: Column) -> WindowSpec:
        """Return a window that partitions boundary rows by key and all other rows by key and slice."""
        return Window.partitionBy(*self.keys, when(~is_boundary, col("__slice")))


def transform_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform_fn: Callable[[DataFrame, Timeline], DataFrame],
    sized_by: SizeHint = None,
) -> DataFrame:
    """Apply ``transform_fn`` to each key's rows, sorted by ``order``. Ties are ordered arbitrarily.

    ``transform_fn`` may filter rows and add columns between timeline calls. Hot key detection eagerly scans
    the key columns once. If ``df`` is expensive to compute, set ``sized_by`` to a cheaper DataFrame with
    similar row counts per key, such as the source log, or to the total row count if it is known.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    is_small_input = isinstance(sized_by, int) and sized_by <= threshold
    keys_df = (sized_by if isinstance(sized_by, DataFrame) else df).select(*keys)
    if (
        is_small_input
        or (hot_key_counts := _find_hot_keys(keys_df, threshold)).num_rows == 0
    ):
        return transform_fn(df, Timeline(keys, order))

    hot_keys = broadcast(
        spark.createDataFrame(hot_key_counts.select(keys), keys_df.schema)
    )
    num_slices = min(
        math.ceil(sum(hot_key_counts["rows"].to_pylist()) / threshold),
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sliced_df = filter_by_keys(df, hot_keys).repartitionByRange(
        num_slices, *keys, *order
    )
    regular_result = transform_fn(
        filter_by_keys(df, hot_keys, "left_anti"), Timeline(keys, order)
    )
    hot_key_result = transform_fn(
        sliced_df.withColumn("__slice", spark_partition_id()),
        SlicedTimeline(keys, order),
    )
    return regular_result.unionByName(hot_key_result.drop("__slice"))


def _find_hot_keys(keys_df: DataFrame, threshold: int) -> pa.Table:
    """Return keys estimated by sampling to exceed ``threshold`` rows, with the estimate in the ``rows`` column."""
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    estimates = (
        keys_df.sample(fraction, seed=0)
        .groupBy(*keys_df.columns)
        .agg((count("*") / fraction).alias("rows"))
    )
    return (
        estimates.filter(col("rows") > threshold)
        .orderBy(desc("rows"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )


def with_lag_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: SizeHint = None,
    **values: Column,
) -> DataFrame:
    """Add values from the previous row with the same key."""
    return transform_timelines(
        df,
        keys,
        order,
        lambda subset_df, timeline: timeline.previous(subset_df, **values),
        sized_by,
    )


def with_cumulative_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: SizeHint = None,
    **sizes: Column,
) -> DataFrame:
    """Add each row's start offset: the cumulative sum of ``sizes`` over preceding rows with the same key."""
    offsets = transform_timelines(
        df,
        keys,
        order,
        lambda subset_df, timeline: timeline.earlier(subset_df, F.sum, **sizes),
        sized_by,
    )
    return offsets.fillna(0, list(sizes))
