"""As-of (point-in-time) joins, which match each row to the version valid at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from changelake.operators.timeline import (
    SizeHint,
    Timeline,
    transform_timelines,
    last_known,
)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    at: str,
    version_order: Sequence[str],
    sized_by: SizeHint = None,
) -> DataFrame:
    """Add the non-key columns of ``versions`` to every row of ``df``, with nulls where no version matches.

    The first column of ``version_order`` is the version's effective time; the rest are tie-breakers. Each row
    matches the latest version of its key effective at or before its timestamp ``at``. Null keys and null
    timestamps never match. If ``on`` is empty, rows are matched on time alone.

    Both sides are unioned into one timeline, so the join costs a sort instead of a rows-by-versions product.
    """
    value_columns = [name for name in versions.columns if name not in on]
    version_rows = versions.dropna(subset=[*on, version_order[0]]).select(
        *on,
        col(version_order[0]).alias("__at"),
        lit(False).alias("__asks"),
        struct(*version_order).alias("__rank"),
        struct(*value_columns).alias("__version"),
    )
    # The hash acts as a salt, so rows with the same key and timestamp can be split across slices.
    probe_rows = df.withColumns(
        {"__at": col(at), "__asks": lit(True), "__spread": F.hash(*df.columns)}
    )
    combined = probe_rows.unionByName(
        version_rows, allowMissingColumns=True
    ).withColumn("__all", lit(0))

    def forward_fill(timeline_df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.earlier(
            timeline_df, last_known, __found=col("__version")
        ).filter("__asks")

    filled = transform_timelines(
        combined,
        on or ["__all"],
        ["__at", "__asks", "__rank", "__spread"],
        forward_fill,
        sized_by,
    )
    return filled.select(*df.columns, "__found.*")
