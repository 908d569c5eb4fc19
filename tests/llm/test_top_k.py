"""Test top-k search against brute-force inner product search."""

import numpy as np
import pytest

from changelake.llm import queries
from changelake.llm.top_k import top_k
from changelake.session import create_local_df
from tests.llm.corpus import with_conflicting_columns, write_corpus
from tests.support import assert_matches_definition, get_physical_plan, rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize(
    ("count", "dimensions", "spread", "block_components"),
    [(3000, 40, 20, 1 << 21), (600, 3, 1, 500), (300, 17, 1 << 29, 1 << 21)],
    ids=["pruned", "ties over many shards", "beyond doubles"],
)
def test_top_k_matches_brute_force(spark, count, dimensions, spread, block_components):
    matrix = np.random.default_rng(count).integers(
        -spread, spread + 1, (count, dimensions)
    )
    matrix[::3] = matrix[0]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    )
    expected = []
    for query_id in range(0, count, 20):
        scores = matrix @ matrix[query_id]
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    result = top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        7,
        block_components=block_components,
    )
    assert "Join" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)
    assert rows(result) == expected


def test_edge_case_vectors_have_defined_results(spark):
    edge_cases = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [4]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9]),
    ]
    vectors_df = create_local_df(
        spark, [*edge_cases, (6, [1 << 40]), (7, [-1, 0, 5])], VECTOR_SCHEMA
    )
    result = top_k(vectors_df.filter("vec_id in (1, 4, 5, 6)"), vectors_df, 9)
    assert rows(result) == [(1, 1, 2, 3), (1, 2, 3, 0), (1, 3, 7, -1)]
    assert (
        rows(top_k(vectors_df.filter("vec_id = 6"), vectors_df.filter("vec_id = 6"), 9))
        == []
    )


def test_sample_and_edge_case_embeddings_match_sql_definition(
    spark, shop_dir, tmp_path
):
    edge_cases = [
        [0.5, -0.01],
        None,
        [float("nan"), 0],
        [float("-inf"), 1],
        [None, 1],
        [-0.5, 0.01],
        [0, 0],
    ]
    edge_case_dir = write_corpus(
        tmp_path,
        embeddings=[(10 * i - 20, vector) for i, vector in enumerate(edge_cases)],
    )
    for data_dir in (shop_dir, edge_case_dir):
        assert_matches_definition(
            queries.nearest_embeddings(spark, data_dir), data_dir, "nearest_embeddings"
        )
