"""Test SimHash fingerprints and near-duplicate clusters against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from changelake.llm import queries
from changelake.llm.simhash import drop_near_duplicates, find_near_duplicates
from changelake.llm.vantage import forest_masks, find_neighbour_edges
from changelake.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_rows
from tests.support import sort_rows, rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(num_nodes: int, edges: list) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_clusters(fingerprints: list[int]) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    return reference_connected_components(
        len(bits), np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= 4).tolist()
    )


@pytest.mark.parametrize("key_bits", [0, 5, 12, 13, 23])
def test_forest_masks_cover_all_pairs_within_hamming_radius(key_bits):
    masks = np.array(forest_masks(key_bits, 4)).view(np.uint64)
    bit_flips = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in itertools.combinations(range(64), 4)
        ],
        np.uint64,
    )
    assert (np.bitwise_count(masks) == key_bits).all()
    assert np.any([bit_flips & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize(
    ("tree_members", "shard_members"), [(9999, 9999), (9999, 400), (500, 300)]
)
def test_connected_components_match_brute_force(spark, tree_members, shard_members):
    rng = random.Random(1)

    def flip_random_bits(bits: int, num_flips: int, bit_width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(1000))]
    fingerprints += [
        flip_random_bits(bits, rng.choice((3, 4, 4, 5))) for bits in fingerprints
    ]
    fingerprints = sorted(
        {
            *fingerprints,
            *(
                flip_random_bits(fingerprints[5], rng.randint(1, 9), 30)
                for _ in range(1000)
            ),
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = find_neighbour_edges(
        create_local_df(spark, zip(signed), "print long"),
        4,
        tree_members,
        shard_members,
    ).distinct()
    node_ids = {bits: node_id for node_id, bits in enumerate(signed)}
    assert reference_connected_components(
        len(fingerprints),
        [[node_ids[endpoint] for endpoint in edge] for edge in rows(edges_df)],
    ) == brute_force_clusters(fingerprints)


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(1, 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A\tb\n c  d\re",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    fingerprints = [fingerprint(text) for text in texts]
    actual = [
        (bits % (1 << 64), cluster)
        for _, bits, cluster in rows(find_near_duplicates(documents(spark, texts)))
    ]
    assert actual == list(
        zip(fingerprints, brute_force_clusters(fingerprints), strict=True)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = generate_text(1, 3000)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    texts = [text_a, text_a, f"{text_a} x", text_a, text_b, text_c, text_c, None, ""]
    docs_df = documents(spark, texts, [4, 4, 5, None, 4, None, None, 7, 8])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(4, text_a), (4, text_b), (None, text_c), (7, None)]
    )


def test_sample_documents_match_brute_force(spark, shop_dir):
    doc_ids, texts = zip(
        *sorted(read_rows(shop_dir, "documents", "doc_id", "text")), strict=True
    )
    fingerprints = [fingerprint(text) for text in texts]
    expected = zip(
        doc_ids,
        (f"{bits:016x}" for bits in fingerprints),
        (doc_ids[cluster] for cluster in brute_force_clusters(fingerprints)),
        strict=True,
    )
    assert rows(queries.near_duplicate_groups(spark, shop_dir)) == list(expected)
