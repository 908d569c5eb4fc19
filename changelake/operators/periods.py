"""Build validity periods (SCD Type 2) from change logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lead, struct, when

from changelake.functions.times import date_from_millis, from_millis
from changelake.operators.latest import latest_per_key, live
from changelake.operators.timeline import SizeHint, Timeline, transform_timelines
from changelake.tables import VERSION_ORDER_COLUMNS


def attribute_periods(
    changes: DataFrame,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str] = VERSION_ORDER_COLUMNS,
    sized_by: SizeHint = None,
) -> DataFrame:
    """Return one row per period in which a key existed and its ``attributes`` were unchanged.

    If a key has several changes in the same millisecond, only the last is used. ``valid_to`` is exclusive,
    and null for an open period. Changes with a null key or timestamp are dropped.
    """
    state = when(~col("__deleted"), struct(*attributes))
    ts_ms = col("__ts_ms")

    def build_periods(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = timeline.following(df, __next_ms=ts_ms).filter(
            ~ts_ms.eqNullSafe(col("__next_ms"))
        )
        df = timeline.previous(df, __state=state).filter(
            ~state.eqNullSafe(col("__state"))
        )
        return live(timeline.following(df, valid_to=from_millis(ts_ms)))

    periods = transform_timelines(
        changes.dropna(subset=[key, "__ts_ms"]), [key], order, build_periods, sized_by
    )
    return periods.select(
        key, *attributes, from_millis(ts_ms).alias("valid_from"), "valid_to"
    )


def end_of_day_periods(change_log: DataFrame, key: str) -> DataFrame:
    """Return the last change per key and day, valid from ``from_day`` (inclusive) to ``until_day`` (exclusive).

    A key's final change stays valid through the last day of the whole log. Periods in which the key is deleted
    are dropped. Rows are deduplicated to one per key and day before the per-key window, so hot keys cause no skew.
    """
    dated_changes = change_log.dropna(subset=[key, "__ts_ms"]).withColumn(
        "from_day", date_from_millis(col("__ts_ms"))
    )
    end_of_log = dated_changes.agg(
        date_add(date_from_millis(F.max("__ts_ms")), 1)
    ).scalar()
    daily_latest = latest_per_key(dated_changes, [key, "from_day"])
    daily_latest = daily_latest.withColumn(
        "until_day", lead("from_day").over(Window.partitionBy(key).orderBy("from_day"))
    )
    return live(daily_latest).withColumn("until_day", coalesce("until_day", end_of_log))
