"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from changelake.session import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of a two-column edge list with a representative of its ``component``.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours. This removes a
    constant fraction of the nodes on average, so even a long chain takes a logarithmic number of iterations, each
    on a smaller graph. A node's neighbours are only ever aggregated, so high-degree nodes add no extra cost.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        graph = checkpoint(_deduplicate_edges(edges.toDF("node", "neighbour")))
        contractions: list[DataFrame] = []
        while not graph.isEmpty():
            contractions.append(
                checkpoint(_find_merge_targets(graph, salt=len(contractions)))
            )
            graph = checkpoint(
                _deduplicate_edges(
                    _relabel_nodes(
                        _relabel_nodes(graph, "node", contractions[-1]),
                        "neighbour",
                        contractions[-1],
                    )
                )
            )

        components = (
            contractions.pop() if contractions else graph.toDF("node", "component")
        )
        for contraction in reversed(contractions):
            components = _relabel_nodes(contraction, "component", components)
        return materialize(components)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("node", "neighbour")
    canonical_edges = edges.filter("node <> neighbour").select(
        least(*endpoints), greatest(*endpoints)
    )
    return canonical_edges.toDF(*endpoints).distinct()


def _find_merge_targets(graph: DataFrame, salt: int) -> DataFrame:
    node = col("node")
    neighbour = col("neighbour")
    min_hash_endpoint = when(
        xxhash64(lit(salt), node) < xxhash64(lit(salt), neighbour), node
    ).otherwise(neighbour)
    candidates = graph.select(
        explode(array(node, neighbour)).alias("node"), min_hash_endpoint.alias("offer")
    )
    merge_target = min_by("offer", xxhash64(lit(salt), "offer"))
    return candidates.groupBy("node").agg(merge_target.alias("component"))


def _relabel_nodes(df: DataFrame, column: str, merge_targets: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = df.join(merge_targets.toDF(column, "__into"), column, "left")
    return joined.withColumn(column, coalesce("__into", column)).select(*df.columns)
