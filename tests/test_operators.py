"""Tests that compare the operators with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from changelake.operators.as_of import as_of_join
from changelake.operators.baskets import Baskets
from changelake.operators.communities import bipartite_communities
from changelake.operators.components import connected_components
from changelake.operators.lookup import lookup_join, filter_by_keys
from changelake.operators.quantiles import summarize_distribution
from changelake.operators.streaks import find_streaks
from changelake.operators.timeline import transform_timelines, last_known
from changelake.session import get_shared_dir, create_local_df
from tests.support import sort_rows, rows


@pytest.fixture(params=["plain", "sliced"])
def either_path(request):
    if request.param == "sliced":
        request.getfixturevalue("small_hot_keys")


def generate_skewed_series(seed, size=300):
    """Return random (key, time, value) rows in which 1 and null are hot keys."""
    rng = Random(seed)
    return [
        (
            rng.choice([1, None, rng.randint(2, 40)]),
            time,
            rng.choice([None, *range(-3, 6)]),
        )
        for time in rng.sample(range(1000), size)
    ]


def group_by_key(records):
    groups = defaultdict(list)
    for row in sorted(records, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups.values()


def test_timeline_computes_lag_lead_and_running_aggregates(spark, either_path):
    def add_window_columns(df, timeline):
        value = col("value")
        df = timeline.following(timeline.previous(df, before=value), after=value)
        return timeline.earlier(
            timeline.earlier(df, F.sum, total=value), last_known, known=value
        )

    expected = []
    for group in group_by_key(generate_skewed_series(1)):
        values = [None, *[value for _, _, value in group], None]
        for i, row in enumerate(group, start=1):
            prior_values = [value for value in values[:i] if value is not None]
            total, last = (
                (sum(prior_values), prior_values[-1]) if prior_values else (None, None)
            )
            expected.append((*row, values[i - 1], values[i + 1], total, last))
    input_df = create_local_df(
        spark, generate_skewed_series(1), "key bigint, time bigint, value bigint"
    )
    assert rows(
        transform_timelines(input_df, ["key"], ["time"], add_window_columns)
    ) == sort_rows(expected)


def test_hot_key_is_split_across_slices(spark):
    input_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id as time"
    )

    def count_rows_per_slice(df, _):
        return (
            df.filter("key = 0")
            .groupBy(*[name for name in df.columns if name != "time"])
            .count()
        )

    sizes = [
        size
        for (size,) in rows(
            transform_timelines(input_df, ["key"], ["time"], count_rows_per_slice),
            "count",
        )
    ]
    assert sum(sizes) == 300_000
    assert max(sizes) < 150_000


def test_as_of_join_matches_latest_effective_version(spark, either_path):
    rng = Random(2)
    keys = [1, 1, 2, 3, None]
    times = [None, *range(12)]
    lookups = [(rng.choice(keys), rng.choice(times)) for _ in range(120)]
    versions = [(rng.choice(keys), rng.choice(times), seq) for seq in range(40)]

    def get_version_as_of(key, as_of):
        key_versions = [
            (ts, seq) for version_key, ts, seq in versions if version_key == key
        ]
        candidates = [
            (ts, seq)
            for ts, seq in key_versions
            if None not in (key, as_of, ts) and ts <= as_of
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        create_local_df(spark, lookups, "key bigint, at bigint"),
        create_local_df(spark, versions, "key bigint, since bigint, number bigint"),
        ["key"],
        "at",
        ["since", "number"],
    )
    assert rows(joined_df) == sort_rows(
        (*lookup, *get_version_as_of(*lookup)) for lookup in lookups
    )


def test_streaks_are_maximal(spark, either_path):
    expected = []
    for group in group_by_key(generate_skewed_series(3)):
        runs = [
            (is_positive, list(run))
            for is_positive, run in groupby(group, lambda row: (row[2] or 0) > 0)
        ]
        for (is_positive, run), (_, next_run) in pairwise(
            [*runs, (False, [(None, None)])]
        ):
            if is_positive:
                expected.append(
                    (
                        run[0][0],
                        run[0][1],
                        run[-1][1],
                        next_run[0][1],
                        sum(row[2] for row in run),
                    )
                )
    input_df = create_local_df(
        spark, generate_skewed_series(3), "key bigint, time bigint, value bigint"
    )
    streaks_df = find_streaks(
        input_df, ["key"], ["time"], col("value") > 0, total=F.sum("value")
    )
    assert rows(
        streaks_df, "key", "first.time", "last.time", "ended_by.time", "total"
    ) == sort_rows(expected)


def test_percentile_matches_exact_value_at_rank(spark):
    rng = Random(4)
    groups = {
        size: [rng.randint(-300, 300) for _ in range(size)] for size in range(1, 201)
    }
    rows_with_nulls = [
        (size, value) for size in groups for value in [*groups[size], None]
    ]
    input_df = create_local_df(spark, rows_with_nulls, "size int, value bigint")
    summary_df = summarize_distribution(
        input_df, ["size"], "value", percent=95, bin_width=16
    )
    assert rows(summary_df) == [
        (
            size,
            size,
            pytest.approx(sum(values) / size),
            max(values),
            sorted(values)[min(size - 1, int(size * 0.95))],
        )
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("few_groups", [False, True])
def test_percentile_handles_duplicates_nulls_and_empty_input(spark, few_groups):
    groups = {
        "wide": [*range(-90, 10), None],
        "tied": [-1] * 99 + [70],
        "low": [-40],
        "unset": [None],
        None: [5],
    }
    input_df = create_local_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value bigint",
    )

    def summarize(df):
        return rows(
            summarize_distribution(
                df, ["key"], "value", percent=95, bin_width=16, few_groups=few_groups
            )
        )

    assert summarize(input_df) == [
        ("low", 1, -40.0, -40, -40),
        ("tied", 100, -0.29, 70, -1),
        ("wide", 100, -40.5, 9, 5),
    ]
    assert (
        summarize(input_df.filter("value is null"))
        == summarize(input_df.limit(0))
        == []
    )


def test_connected_components_of_long_path_star_and_cycle(spark):
    path_nodes = Random(5).sample(range(1000), 200)
    groups = [path_nodes, [2000, *range(2001, 2300)], [-1, -2, -3]]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    edges = [
        *pairwise(path_nodes),
        *[(2000, leaf) for leaf in groups[1]],
        *cycle_edges,
        (7777, 7777),
        (None, 1),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert rows(members_df, "nodes") == sorted((sorted(group),) for group in groups)


@pytest.mark.parametrize(
    ("iterate", "tables_left", "result_rows"),
    [
        (connected_components, 1, 21),
        (lambda edges_df: bipartite_communities(edges_df, "a", "b", passes=2), 2, 20),
        (
            lambda edges_df: Baskets(edges_df, "a", "b").page_rank(
                iterations=3, damping=0.85
            ),
            3,
            20,
        ),
    ],
    ids=["components", "communities", "page_rank"],
)
def test_iterative_operators_clean_up_intermediate_tables(
    spark, iterate, tables_left, result_rows
):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    markers_before = set(shared_dir.rglob("_SUCCESS"))
    result_df = iterate(
        create_local_df(spark, pairwise(range(21)), "a bigint, b bigint")
    )
    markers_after = set(shared_dir.rglob("_SUCCESS"))
    assert (
        markers_before <= markers_after
        and len(markers_after - markers_before) == tables_left
    )
    assert len(rows(result_df)) == result_rows


def test_detects_planted_communities_despite_user_and_product_hubs(spark):
    community_edges = [
        (user, product)
        for user in range(40)
        for product in range(40)
        if user // 10 == product // 10
    ]
    hub_edges = [(user, -1) for user in range(40)] + [
        (-1, product) for product in range(40)
    ]
    edges_df = create_local_df(
        spark, community_edges + hub_edges, "user bigint, product bigint"
    )
    communities_df = bipartite_communities(
        edges_df, "user", "product", passes=2
    ).filter("user >= 0")
    members_df = communities_df.groupBy("community").agg(
        sort_array(collect_list("user")).alias("users")
    )
    assert rows(members_df, "users") == [
        (list(range(start, start + 10)),) for start in range(0, 40, 10)
    ]


def test_null_keys_match_in_filter_by_keys_but_not_in_lookup_join(spark):
    fact_df = create_local_df(spark, [(None,), (1,), (2,)], "key bigint")
    dimension_df = create_local_df(
        spark, [(None, "none"), (1, "one")], "key bigint, name string"
    )
    assert rows(lookup_join(fact_df, dimension_df, "key", "left")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert rows(filter_by_keys(fact_df, dimension_df.select("key"))) == [(None,), (1,)]


class TestBaskets:
    """Tests on many small baskets, two large overlapping baskets, and items that never co-occur with another."""

    random = Random(6)
    contents = [set(range(60)), set(range(40, 90)), {500}, {501}, {501}]
    for size in random.choices(range(1, 5), k=120):
        contents.append(set(random.choices([1] * 50 + list(range(100)), k=size)))
    shared = Counter(
        pair for basket in contents for pair in combinations(sorted(basket), 2)
    )
    items = sorted(set().union(*contents))

    @pytest.fixture(scope="class")
    @classmethod
    def baskets(cls, spark):
        members = [
            (basket, item)
            for basket, items in enumerate(cls.contents)
            for item in items
        ]
        df = create_local_df(
            spark,
            [*members, *members[:9], (None, 1), (1, None)],
            "basket bigint, item bigint",
        )
        return Baskets(df, "basket", "item", block_size=8)

    def links(self, item):
        return {
            a if b == item else b: count
            for (a, b), count in self.shared.items()
            if item in (a, b)
        }

    def test_repeated_pairs(self, baskets):
        assert rows(baskets.repeated_pairs()) == sorted(
            (*pair, n) for pair, n in self.shared.items() if n > 1
        )

    def test_neighbour_counts(self, baskets):
        assert rows(baskets.neighbour_counts()) == [
            (item, len(self.links(item))) for item in self.items
        ]

    def test_page_rank(self, baskets):
        edges = {item: self.links(item) for item in self.items}
        num_items = len(self.items)
        scores = dict.fromkeys(self.items, 1 / num_items)
        for _ in range(3):
            dangling_share = (
                sum(score for item, score in scores.items() if not edges[item])
                / num_items
            )
            shares = {
                item: scores[item] / sum(edges[item].values())
                for item in scores
                if edges[item]
            }
            incoming = {
                item: sum(
                    shares[other] * weight for other, weight in edges[item].items()
                )
                for item in scores
            }
            scores = {
                item: 0.15 / num_items + 0.85 * (dangling_share + incoming[item])
                for item in scores
            }
        assert dict(rows(baskets.page_rank(3, 0.85))) == pytest.approx(
            scores, rel=1e-12
        )


def test_large_basket_avoids_pair_explosion(spark):
    """Enumerating every pair in a 200,000-item basket would produce 20 billion rows."""
    large_df = spark.range(200_000).selectExpr("0L as basket", "id as item")
    baskets = Baskets(
        large_df.union(
            create_local_df(spark, [(1, 5), (1, 6), (1, -1)], large_df.schema)
        ),
        "basket",
        "item",
    )
    assert rows(baskets.repeated_pairs()) == [(5, 6, 2)]
    assert rows(baskets.neighbour_counts().filter("item in (-1, 5, 7)")) == [
        (-1, 2),
        (5, 200_000),
        (7, 199_999),
    ]


def test_neighbour_counts_avoid_pair_explosion_for_overlapping_large_baskets(spark):
    large_dfs = [
        spark.range(start, start + 100_000).selectExpr(
            f"{start}L as basket", "id as item"
        )
        for start in (0, 50)
    ]
    small_baskets_df = spark.range(100_000).selectExpr(
        "-1 - id div 2 as basket", "id as item"
    )
    counts_df = Baskets(
        small_baskets_df.union(large_dfs[0]).union(large_dfs[1]), "basket", "item"
    ).neighbour_counts()
    assert rows(counts_df.groupBy("neighbour_count").count()) == [
        (99_999, 100),
        (100_049, 99_950),
    ]
