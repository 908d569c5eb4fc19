"""Tests for the ML models: exact checks on deterministic columns and holdout accuracy checks on predictions."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from changelake.functions.times import epoch_millis, time_literal
from changelake.plans.insights.anomalies import (
    change_flow_anomalies,
    detect_flow_anomalies,
)
from changelake.plans.insights.demand import forecast_week, product_demand_forecast
from changelake.plans.insights.recommendations import product_recommendations, recommend
from changelake.plans.insights.repeat_purchase import (
    predict_repeat_purchases,
    repeat_purchase_model,
)
from changelake.plans.insights.segments import assign_segments, customer_segments
from changelake.plans.models.staging import read_staging_view
from changelake.session import create_local_df
from changelake.sources.dataset import read_logs, read_table
from changelake.tables import ORDER_ITEMS, ORDERS
from tests.support import (
    query_sql_definition,
    log,
    make_change_log_rows,
    rows,
    write_data_dir,
)

CUTOFF = datetime(2026, 3, 2)
FOUR_WEEKS = timedelta(days=28)
FORECAST_START = date(2026, 3, 16)


@pytest.fixture(params=["shop_dir", "odd_dir"])
def data_dir(request):
    """Return each dataset in turn. Accuracy is only checked on `shop_dir`, because `odd_dir` is noise."""
    return request.getfixturevalue(request.param)


def orders_by_user(data_dir):
    user_orders = defaultdict(list)
    for user, ts, amount in query_sql_definition(
        data_dir, "priced_orders", "user_id, created_at, coalesce(amount, 0)"
    ):
        if None not in (user, ts):
            user_orders[user].append((ts, amount))
    return user_orders


def area_under_curve(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_repeat_purchase_auc_is_near_or_above_recent_orders_baseline(
    spark, data_dir, shop_dir
):
    result = rows(repeat_purchase_model(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (
            user,
            sum(CUTOFF - FOUR_WEEKS <= ts < CUTOFF for ts, _ in orders),
            any(CUTOFF <= ts < CUTOFF + FOUR_WEEKS for ts, _ in orders),
        )
        for user, orders in orders_by_user(data_dir).items()
        if min(orders)[0] < CUTOFF
    )
    _, recent_counts, labels, probabilities = zip(*result, strict=True)
    assert all(0 <= probability <= 1 for probability in probabilities)
    if data_dir == shop_dir:
        assert (
            area_under_curve(probabilities, labels)
            >= area_under_curve(recent_counts, labels) - 0.02
        )


def test_repeat_purchase_does_not_leak_data_after_cutoff(spark, shop_dir):
    orders = read_staging_view(spark, shop_dir, ORDERS)
    with_holdout, without_holdout = (
        dict(rows(predict_repeat_purchases(input_df, CUTOFF), "user_id", "probability"))
        for input_df in (
            orders,
            orders.filter(col("created_at") < time_literal(CUTOFF)),
        )
    )
    assert with_holdout == pytest.approx(without_holdout, abs=1e-9)


def test_repeat_purchase_probability_defaults_to_half_without_training_data(spark):
    orders = log(
        spark, ORDERS, {"user_id": 1, "created_at": CUTOFF - timedelta(days=1)}
    )
    assert rows(predict_repeat_purchases(orders, CUTOFF)) == [(1, 1, False, 0.5)]


def test_segments_have_low_within_cluster_variance(spark, data_dir, shop_dir):
    result = rows(customer_segments(spark, data_dir))
    user_orders = orders_by_user(data_dir)
    as_of_date = max(max(orders)[0] for orders in user_orders.values()).date()
    assert [row[:4] for row in result] == sorted(
        (
            user,
            (as_of_date - max(orders)[0].date()).days,
            len(orders),
            float(sum(amount for _, amount in orders)),
        )
        for user, orders in user_orders.items()
    )
    segments = np.array([row[4] for row in result])
    assert set(segments) <= set(range(5))
    if data_dir == shop_dir:
        features = np.log1p(np.maximum([row[1:4] for row in result], 0))
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        assert (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        ).mean() >= 0.9
        assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (
            features**2
        ).sum()
        assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([5.0], [0]), ([5.0, 5.0], [0, 0]), ([-1.0, 9.0, 9.0], [1, 0, 0])],
)
def test_segments_with_fewer_distinct_customers_than_segments(spark, values, expected):
    schema = "recency_days int, order_rows long, lifetime_value double"
    customers = create_local_df(spark, [(0, 1, value) for value in values], schema)
    assert [row[-1] for row in rows(assign_segments(customers, 5))] == expected


def test_recommendations_fill_top_k_with_unpurchased_products_and_beat_popularity_baseline(
    spark, data_dir, shop_dir
):
    orders = query_sql_definition(
        data_dir, "stg_orders", "order_id, user_id, created_at"
    )
    orders_by_id = {row[0]: row[1:] for row in orders if None not in row}
    train = defaultdict(set)
    holdout = defaultdict(set)
    for order, product in query_sql_definition(data_dir, "order_products"):
        if order in orders_by_id:
            user, ts = orders_by_id[order]
            (train if ts < CUTOFF else holdout)[user].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_user = defaultdict(list)
    for user, *rec in rows(product_recommendations(spark, data_dir)):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) <= set(train)
    hits = baseline_hits = 0
    for user, purchased in train.items():
        candidates = [
            product for product in popularity_ranking if product not in purchased
        ]
        ranks, products, scores = (
            [rec[i] for rec in recs_by_user[user]] for i in range(3)
        )
        assert ranks == list(range(1, min(len(candidates), 5) + 1))
        assert len(set(products) & set(candidates)) == len(products)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
        hits += len(holdout[user].intersection(products))
        baseline_hits += len(holdout[user].intersection(candidates[:5]))
    if data_dir == shop_dir:
        assert hits > 1.2 * baseline_hits


def test_recommends_remaining_products_to_user_who_bought_nearly_all(spark):
    """The only three products that user 1 has not purchased are the least popular ones."""
    bulk_rows = [(user, product) for user in (1, 2) for product in range(300)]
    purchases = create_local_df(
        spark,
        [*bulk_rows, (3, 997), (4, 998), (5, 999)],
        "user_id bigint, product_id bigint",
    )
    recs_df = recommend(purchases, 5)
    assert rows(recs_df.filter("user_id = 1"), "product_id") == [(997,), (998,), (999,)]
    assert rows(recs_df.filter("user_id = 3"), "product_id") == [
        (product,) for product in range(5)
    ]


def test_forecast_beats_four_week_mean_baseline(spark, data_dir, shop_dir):
    units = Counter()
    for product, day, quantity in query_sql_definition(
        data_dir, "stg_order_items", "product_id, created_at::date, quantity"
    ):
        if None not in (product, day, quantity):
            units[product, (day - FORECAST_START).days] += quantity
    means = {
        product: sum(units[product, -n] for n in range(1, 29)) / 28
        for product, day in units
        if day < 0
    }
    result = rows(product_demand_forecast(spark, data_dir))
    assert [row[:4] for row in result] == [
        (product, FORECAST_START + timedelta(day), units[product, day], means[product])
        for product in sorted(means)
        for day in range(7)
    ]
    actual, baseline, forecast = np.array([row[2:] for row in result]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if data_dir == shop_dir:
        assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_does_not_leak_data_from_forecast_week(spark, shop_dir):
    items = read_staging_view(spark, shop_dir, ORDER_ITEMS)
    with_holdout, without_holdout = (
        [row[-1] for row in rows(forecast_week(input_df, FORECAST_START))]
        for input_df in (
            items,
            items.filter(col("created_at").cast("date") < FORECAST_START),
        )
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_flags_injected_outage_spike_and_slowdown_but_not_seasonal_peaks(
    spark, tmp_path
):
    rng = Random(0)
    hours = [datetime(2026, 2, 2) + timedelta(hours=n) for n in range(6 * 7 * 24)]
    outage = hours[500]
    spike = hours[700]
    slowdown = hours[-30]
    changes, runs = [], []
    for hour in hours:
        baseline = (
            20
            + 40 * (hour.hour == 20)
            + 60 * (hour.weekday() == 5 and hour.hour == 9)
            + rng.randint(-3, 3)
        )
        count = {outage: 0, spike: 5 * baseline}.get(hour, baseline)
        changes += [{"__ts_ms": epoch_millis(hour) + 3_599_999}] * count
        seconds = 590.0 if hour == slowdown else rng.uniform(280, 300)
        latencies = {"p95_latency_seconds": seconds, "max_latency_seconds": seconds}
        runs.append({"run_ts": hour, "table_name": "orders", **latencies})
    snapshot = [{"__ts_ms": epoch_millis(hours[100]), "__op": "r"}] * 500
    orders_log = make_change_log_rows(*changes, *snapshot, {"__ts_ms": None})
    data_dir = write_data_dir(tmp_path, orders_raw=orders_log, latency_log=runs[-120:])
    anomalies_df = change_flow_anomalies(spark, data_dir).filter("unusual")
    assert rows(anomalies_df, "hour_start", "metric", "over_limit") == [
        (outage, "volume", False),
        (spike, "volume", False),
        (slowdown, "latency", False),
    ]


def test_anomaly_flags_are_robust_to_old_outlier_event_and_future_data(spark, shop_dir):
    logs = read_logs(spark, shop_dir)
    latencies = read_table(spark, shop_dir, "latency_log")

    def score_volume(orders):
        hourly_df = detect_flow_anomalies(logs | {ORDERS: orders}, latencies).filter(
            "table_name = 'orders' and metric = 'volume'"
        )
        return set(rows(hourly_df, "unusual", "hour_start", "expected"))

    baseline = score_volume(logs[ORDERS])
    with_outlier = score_volume(
        logs[ORDERS].union(
            log(spark, ORDERS, {"__ts_ms": epoch_millis(datetime(2025, 3, 1))})
        )
    )
    assert (
        len(
            {hour for flag, hour, _ in baseline if flag}
            ^ {hour for flag, hour, _ in with_outlier if flag}
        )
        <= 2
    )
    assert score_volume(logs[ORDERS].filter(col("__ts_ms") < epoch_millis(CUTOFF))) >= {
        r for r in baseline if r[1] < CUTOFF
    }


def test_anomalies_are_rare_and_every_hour_has_a_score(spark, data_dir):
    result = rows(change_flow_anomalies(spark, data_dir), "score", "unusual")
    assert all(math.isfinite(score) for score, _ in result)
    assert sum(is_anomaly for _, is_anomaly in result) < 0.03 * len(result)


def test_latency_baseline_is_robust_to_frequent_incidents(spark, shop_dir):
    """Latency for the orders table is typically about 300 seconds, but is much higher in over 10% of hours."""
    hourly_df = change_flow_anomalies(spark, shop_dir).filter(
        "table_name = 'orders' and metric = 'latency'"
    )
    result = rows(hourly_df, "observed", "unusual", "over_limit")
    assert all(is_anomaly for seconds, is_anomaly, _ in result if seconds > 400)
    assert not any(is_anomaly for seconds, is_anomaly, _ in result if seconds < 330)
    assert any(is_anomaly and not over_limit for _, is_anomaly, over_limit in result)
