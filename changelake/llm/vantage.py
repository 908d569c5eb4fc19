"""Exact Hamming radius search over 64-bit fingerprints, using a forest of vantage-point trees.

Each node partitions its *members* into shells by distance from a vantage point. By the triangle inequality, that
distance differs by at most the radius between neighbours. A fingerprint is therefore a member of one shell and
*probes* only the shells within the radius; all other branches are pruned. Spark builds the top levels of each tree
until every shard fits in one task, and that task builds and searches the remaining subtree.

Distances between unrelated fingerprints concentrate around 32, so a single tree would take near-quadratic time.
The forest bounds the tree size instead: neighbours differ in at most ``radius`` blocks of bits, so it is enough to
search among fingerprints that match on the remaining blocks, for every combination of blocks.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    when,
    xxhash64,
)

from changelake.llm.tasks import init_executors, get_shuffle_partitions
from changelake.operators.lookup import lookup_join
from changelake.session import materialize

MAX_TREE_MEMBERS = 1 << 13
SHARD_MEMBERS = 1 << 12
SHELL_WIDTH = 2
MAX_LEAF_MEMBERS = 128
PAIRS_PER_BATCH = 1 << 18


def find_neighbour_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_members: int = MAX_TREE_MEMBERS,
    shard_members: int = SHARD_MEMBERS,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within ``radius``.

    The input must be a single column of distinct fingerprints. Each shard emits a spanning forest of its edges, so a
    dense cluster yields no more edges than it has members.
    """
    spark = fingerprints.sparkSession
    init_executors(spark)
    masks = forest_masks(
        math.ceil(math.log2(max(fingerprints.count() / tree_members, 1))), radius
    )
    bits = col(fingerprints.columns[0])
    roots = array(
        *(xxhash64(lit(tree), bits.bitwiseAND(mask)) for tree, mask in enumerate(masks))
    )
    frontier = fingerprints.select(
        explode(roots).alias("node"), bits.alias("bits"), lit(True).alias("member")
    )

    shards = []
    while not (
        oversized_nodes := _find_oversized_nodes(frontier, shard_members)
    ).isEmpty():
        shards.append(lookup_join(frontier, oversized_nodes, "node", "left_anti"))
        frontier = materialize(
            _descend_level(lookup_join(frontier, oversized_nodes, "node"), radius)
        )

    def search(shard: pa.Table) -> pa.Table:
        hashes = shard["bits"].to_numpy()
        is_member = shard["member"].to_numpy()
        roots = _find_component_roots(
            len(hashes), _find_shard_edges(hashes.view(np.uint64), is_member, radius)
        )
        non_root = roots != np.arange(len(hashes))
        return pa.table({"bits": hashes[non_root], "other": hashes[roots[non_root]]})

    partitioned = reduce(DataFrame.unionByName, shards, frontier).repartition(
        get_shuffle_partitions(spark), "node"
    )
    return partitioned.groupBy("node").applyInArrow(search, "bits long, other long")


def forest_masks(key_bits: int, radius: int) -> list[int]:
    """Return signed masks with ``key_bits`` bits set, such that any ``radius`` bits lie outside at least one mask."""
    n_blocks = next(
        (n for n in range(radius + 1, 65) if (n - radius) * (64 // n) >= key_bits), None
    )
    if n_blocks is None:
        raise ValueError(
            f"a distance of {radius} bits is too wide to search among so many fingerprints"
        )
    blocks = [range(block, 64, n_blocks) for block in range(n_blocks)]
    bit_groups = (
        itertools.chain(*combination)
        for combination in itertools.combinations(blocks, n_blocks - radius)
    )
    masks = {
        sum(1 << bit for bit in itertools.islice(group, key_bits))
        for group in bit_groups
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _find_oversized_nodes(df: DataFrame, max_members: int) -> DataFrame:
    """Return the nodes with too many members for one task, each with a member picked by hash as its vantage point."""
    vantage = min_by("bits", xxhash64("bits", "node"))
    nodes = (
        df.filter("member")
        .groupBy("node")
        .agg(vantage.alias("vantage"), count("*").alias("members"))
    )
    return materialize(nodes.filter(col("members") > max_members).drop("members"))


def _descend_level(df: DataFrame, radius: int) -> DataFrame:
    """Assign rows to child nodes. Members only probe inner shells, so each pair of members is compared once."""

    def to_shell(distance: Column) -> Column:
        return ceil(greatest(distance, lit(0)) / SHELL_WIDTH)

    distance = bit_count(col("bits").bitwiseXOR(col("vantage")))
    is_member = col("member")
    max_distance = when(is_member, distance).otherwise(distance + radius)
    exploded = df.withColumn(
        "shell", explode(sequence(to_shell(distance - radius), to_shell(max_distance)))
    )
    is_shell_member = is_member & (col("shell") == to_shell(distance))
    return exploded.select(
        xxhash64("node", "shell").alias("node"), "bits", is_shell_member.alias("member")
    )


def _find_shard_edges(
    hashes: np.ndarray, is_member: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Build and search a shard's subtree, yielding all edges incident to a member as ``(2, n)`` index arrays."""
    stack = [(np.flatnonzero(is_member), np.flatnonzero(~is_member))]
    while stack:
        members, probes = stack.pop()
        if len(members) <= MAX_LEAF_MEMBERS:
            queries, batch_size = (
                np.concatenate([members, probes]),
                PAIRS_PER_BATCH // MAX_LEAF_MEMBERS,
            )
            for batch in (
                queries[start : start + batch_size]
                for start in range(0, len(queries), batch_size)
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(hashes[members, None] ^ hashes[batch]) <= radius
                )
                yield np.stack(
                    [members[matches // len(batch)], batch[matches % len(batch)]]
                )
            continue
        vantage = hashes[members[len(members) // 2]]
        members, member_offsets = _sort_by_distance(hashes, members, vantage)
        probes, probe_offsets = _sort_by_distance(hashes, probes, vantage)
        for distance in np.flatnonzero(np.diff(member_offsets)).tolist():
            inner = max(distance - radius, 0)
            outer = min(distance + radius, 64) + 1
            outer_members = members[
                member_offsets[distance + 1] : member_offsets[outer]
            ]
            child_probes = np.concatenate(
                [outer_members, probes[probe_offsets[inner] : probe_offsets[outer]]]
            )
            stack.append(
                (
                    members[member_offsets[distance] : member_offsets[distance + 1]],
                    child_probes,
                )
            )


def _sort_by_distance(
    hashes: np.ndarray, indices: np.ndarray, vantage: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices sorted by distance from ``vantage``, and the start offset of each distance from 0 to 65."""
    distances = np.bitwise_count(hashes[indices] ^ vantage)
    order = np.argsort(distances, kind="stable")
    return indices[order], np.searchsorted(
        distances[order], np.arange(66, dtype=np.uint8)
    )


def _find_component_roots(
    n_points: int, edge_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the smallest index in each point's connected component, merging edges incrementally to bound memory."""
    roots = np.arange(n_points)
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for edges in edge_batches:
        buffer.append(edges)
        if (n_buffered := n_buffered + edges.shape[1]) >= PAIRS_PER_BATCH:
            roots = _union_components(roots, np.hstack(buffer))
            buffer = buffer[:1]
            n_buffered = 0
    return _union_components(roots, np.hstack(buffer))


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
