"""Deterministic, size-bounded sampling of training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from changelake.session import materialize


def sample_by_hash(df: DataFrame, columns: Sequence[str], max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hash of ``columns``, regardless of partitioning.

    Prefiltering on the hash leaves about twice that many rows, so the final sort does not grow with the task count.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    row_hash = xxhash64(*columns)
    return materialize(
        df.filter(row_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(row_hash)
        .limit(max_rows)
    )
