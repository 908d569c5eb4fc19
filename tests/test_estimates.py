"""Compare sketch-based estimates with exact results."""

import math
from datetime import timedelta

import pytest

from changelake.plans.audits.hot_keys import (
    MONITORED_COLUMNS,
    approx_hot_keys,
    find_heavy_hitters,
)
from changelake.plans.dashboard.customers import (
    approx_distinct_buyers,
    estimate_distinct_buyers,
)
from changelake.plans.ingest.latency import approx_latency_percentiles
from tests.support import query_sql_definition, query, rows


@pytest.fixture(params=["shop_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    latency_exprs = {
        "capture": "ts_ms - json_extract(doc, '$.source.ts_ms')::bigint",
        "landing": "epoch_us(uploaded_at) / 1000 - ts_ms",
    }
    latencies = {}
    for hop, millis_expr in latency_exprs.items():
        for table, seconds in query_sql_definition(
            data_dir, "lake_events", f"table_name, ({millis_expr}) / 1000"
        ):
            if seconds is not None:
                latencies.setdefault((table, hop), []).append(seconds)
    actual = rows(approx_latency_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in latencies.items()
    )
    for table, hop, count, *percentiles in actual:
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                latencies[table, hop][min_rank - 1] - 0.001
                <= value
                <= latencies[table, hop][max_rank - 1] + 0.001
            )


def test_distinct_buyer_estimates_are_within_five_percent(spark, data_dir):
    orders = [
        row
        for row in query_sql_definition(
            data_dir, "stg_orders", "created_at::date, user_id"
        )
        if None not in row
    ]
    actual = rows(approx_distinct_buyers(spark, data_dir))
    assert [row[0] for row in actual] == sorted({day for day, _ in orders})
    for window_end, order_count, *estimates in actual:
        assert order_count == sum(day == window_end for day, _ in orders)
        exact_counts = [
            len(
                {
                    user
                    for day, user in orders
                    if window_end - timedelta(days) < day <= window_end
                }
            )
            for days in (1, 7, 28)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_distinct_buyer_estimates_stay_accurate_at_high_cardinality(spark):
    orders_df = spark.range(600_000).selectExpr(
        "id div 2 as user_id", "date '2026-03-01' + int(id % 2) as created_at"
    )
    assert [row[2:] for row in rows(estimate_distinct_buyers(orders_df))] == [
        pytest.approx([300_000] * 3, rel=0.05)
    ] * 2


def test_hot_keys_include_keys_at_one_percent_and_exclude_keys_below_half_a_percent(
    spark, data_dir
):
    actual = rows(approx_hot_keys(spark, data_dir))
    for table, column in MONITORED_COLUMNS:
        count_sql = f"select {column}, count(*) from {table.log} where {column} is not null group by 1"
        exact_counts = dict(query(data_dir, count_sql)[1])
        total = sum(exact_counts.values())
        reported = {
            key: tuple(counts)
            for name, key, *counts in actual
            if name == f"{table.log}.{column}"
        }
        assert {key for key in exact_counts if exact_counts[key] >= total / 100} <= set(
            reported
        )
        assert all(exact_counts[key] >= total / 200 for key in reported)
        assert reported == {
            key: (pytest.approx(exact_counts[key], abs=total / 200), total)
            for key in reported
        }


def test_hot_key_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "case when id % 100 = 0 then -1 when id % 205 = 1 then -2 else id end as key_value"
    ((_, value, estimate, total),) = rows(
        find_heavy_hitters(
            spark.range(1_000_000).selectExpr("'x' as source_column", key_expr)
        )
    )
    assert (value, estimate, total) == (-1, pytest.approx(10_000, abs=5_000), 1_000_000)
