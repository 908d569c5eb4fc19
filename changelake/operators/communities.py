"""Community detection in bipartite graphs by label propagation (Barber and Clark, 2009)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, max_by, struct, when, xxhash64

from changelake.operators.lookup import lookup_join
from changelake.session import materialize, scratch_tables

# Smooths every expected count, so that one edge into a tiny community does not outweigh several into a larger one.
# This value gave the best recommendations on the last two weeks of the training period.
PRIOR_LINKS = 0.1


def bipartite_communities(
    edges: DataFrame,
    left: str,
    right: str,
    passes: int,
    prior_links: float = PRIOR_LINKS,
) -> DataFrame:
    """Return each ``left`` node's ``degree`` and ``community``, given distinct ``edges`` between two id columns.

    Each right node starts in its own community. The two sides are then updated alternately, and every node joins
    the community with the highest log-likelihood ratio of observed to expected edges. Using this ratio instead of
    the raw count keeps a hub from absorbing every node. Each update is one join and two aggregations over the
    edges, so no neighbour pairs are generated. The number of communities need not be known in advance.
    """
    degrees = {
        side: edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        for side in (left, right)
    }
    edges = materialize(
        lookup_join(lookup_join(edges, degrees[left], left), degrees[right], right)
    )
    n_edges = edges.count()

    def propagate_labels(
        side: str, other_side: str, neighbours: DataFrame
    ) -> DataFrame:
        volumes = neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
        label_counts = (
            edges.join(neighbours.drop("degree"), other_side)
            .groupBy(side, col(f"{side}_degree").alias("degree"), "community")
            .count()
        )
        expected = col("degree") * (col("volume") / n_edges) + prior_links
        score = struct(
            _log_likelihood_ratio(col("count"), expected), xxhash64("community")
        )
        candidates = lookup_join(label_counts, volumes, "community").groupBy(
            side, "degree"
        )
        return candidates.agg(max_by("community", score).alias("community"))

    initial_labels = edges.select(
        right, col(f"{right}_degree").alias("degree"), col(right).alias("community")
    )
    with scratch_tables(edges.sparkSession) as checkpoint:
        labels = propagate_labels(left, right, initial_labels.distinct())
        for _ in range(passes - 1):
            labels = propagate_labels(
                left,
                right,
                checkpoint(propagate_labels(right, left, checkpoint(labels))),
            )
        return materialize(labels)


def _log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Return the log-likelihood ratio if the observed count exceeds the expected count, otherwise 0."""
    return when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0.0)
