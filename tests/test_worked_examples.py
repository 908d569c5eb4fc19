"""Tests for audits, dashboards and reports on small inputs with hand-computed results. Names are fictional."""

from datetime import date, datetime, timedelta

import pytest

from changelake.jobs import all_jobs
from tests.support import (
    NOON,
    NOON_MS,
    make_envelope,
    make_change_log_rows,
    make_topic_record,
    rows,
    write_data_dir,
)

DAY, DAY_MS = timedelta(days=1), 86_400_000
# NOON is on a Wednesday.
MONDAY = date(2026, 3, 30)
TODAY = NOON.date()


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name, options=None, **tables):
        input_tables = {
            name: make_change_log_rows(*records) if name.endswith("_raw") else records
            for name, records in tables.items()
        }
        return rows(
            all_jobs()[job_name](
                spark,
                write_data_dir(tmp_path / job_name, **input_tables),
                **options or {},
            )
        )

    return run_job


def table(columns, *records):
    return [dict(zip(columns.split(), record, strict=False)) for record in records]


def make_lake_object(table_name, file_number, *lines, uploaded_at=NOON):
    object_name = f"raw/{table_name}/dt=2026-04-01/120000_{file_number:06d}.jsonl"
    return {
        "object_name": object_name,
        "uploaded_at": uploaded_at,
        "content": "\n".join(lines),
    }


SHOP = {
    "users_raw": table(
        "user_id full_name", (1, "Ann"), (2, "Bo"), (3, "Cy"), (4, "Di")
    ),
    "products_raw": table(
        "product_id name category",
        (1, "pen", "desk"),
        (2, "ink", "desk"),
        (3, "mug", "home"),
    ),
    "orders_raw": table(
        "order_id user_id status total_amount created_at __deleted",
        (1, 1, "DELIVERED", 10.0, NOON),
        (2, 1, "CANCELLED", 5.0, NOON + 7 * DAY),
        (3, 2, "PAID", 4.0, NOON),
        (4, 9, "CREATED", 7.0, NOON + 2 * DAY),
        (4, 9, "CREATED", 7.0, NOON + 2 * DAY, True),
    ),
    "order_items_raw": table(
        "order_item_id order_id product_id quantity unit_price created_at",
        (1, 1, 1, 9, 2.0, NOON),
        (1, 1, 1, 2, 2.0, NOON),
        (2, 1, 3, 1, 6.0, NOON),
        (3, 2, 2, 4, 1.0, NOON + 7 * DAY),
        (4, 2, 8, 1, 1.0, NOON + 7 * DAY),
        (5, 7, 3, None, 6.0, NOON),
    ),
}


def test_status_transitions(result):
    histories = {
        1: "CREATED CREATED PAID SHIPPED CANCELLED",
        2: "CREATED SHIPPED PAID paid",
        3: "DELIVERED CANCELLED",
    }
    change_log = [
        {"order_id": order_id, "status": status}
        for order_id, history in histories.items()
        for status in history.split()
    ]
    assert result("audit_status_transitions", orders_raw=change_log) == [
        (7, 2, NOON_MS, "CREATED", "SHIPPED"),
        (8, 2, NOON_MS, "SHIPPED", "PAID"),
        (9, 2, NOON_MS, "PAID", "paid"),
        (11, 3, NOON_MS, "DELIVERED", "CANCELLED"),
    ]


def test_order_totals(result):
    assert result("order_totals", **SHOP) == [
        (1, 2, 2, 3, 10.0),
        (2, 2, 2, 5, 5.0),
        (7, 1, 1, None, None),
    ]


def test_stock_replay_clamps_at_zero(result):
    inventory = table(
        "product_id quantity __ts_ms", (1, 5, 10), (1, 0, 30), (1, 20, 40), (1, 16, 60)
    )
    item_rows = [(1, 1, 9, 5), (2, 1, 8, 20), (3, 1, 3, 50), (3, 1, 3, 55)]
    order_items = table("order_item_id product_id quantity __ts_ms", *item_rows)
    assert result(
        "stock_replay", inventory_raw=inventory, order_items_raw=order_items
    ) == [(1, 5, 20, 11, 17, 16)]


def test_price_changes(result):
    change_log = table(
        "product_id price", (1, 0.0), (1, 2.0), (1, 2.0), (1, None), (1, 3.0), (2, 9.0)
    )
    assert result("price_changes", products_raw=change_log) == [
        (2, 1, NOON, 0.0, 2.0, None),
        (5, 1, NOON, 2.0, 3.0, 1.5),
    ]


def test_daily_trend(result):
    counts = [2, 0, 1, 0, 0, 0, 0, 1]
    revenues = [14, 0, 7, 0, 0, 0, 0, 5]
    averages = map(pytest.approx, [14, 7, 7, 5.25, 4.2, 3.5, 3, 12 / 7])
    days = [TODAY + day_offset * DAY for day_offset in range(8)]
    assert result("bi_daily_trend", **SHOP) == list(
        zip(days, counts, revenues, averages, strict=True)
    )


def test_top_products_breaks_ties_by_lowest_id(result):
    expected = [
        (1, "pen", "desk", 4.0, 1, 2),
        (2, "ink", "desk", 4.0, 2, 3),
        (3, "mug", "home", 6.0, 1, 1),
    ]
    assert result("bi_top_products", **SHOP) == expected


def test_repeat_customers_and_scorecards(result):
    assert result("bi_top_repeat_customers", **SHOP) == [(1, 1, "Ann", None, 2, 15.0)]
    assert result("bi_scorecards", **SHOP) == [(26.0, 4, 4, 2, 1, 0.25, 0.5)]


def test_revenue_reconciliation(result):
    assert result("revenue_reconciliation", **SHOP) == [
        ("matched", 2, 4, 15.0, 15.0, 14.0),
        ("no_items", 1, 0, 4.0, 0.0, 0.0),
        ("unknown_order", 0, 1, 0.0, 0.0, 0.0),
        ("unknown_user", 1, 0, 7.0, 0.0, 0.0),
    ]


def test_category_rollup(result):
    assert result("category_sales_rollup", **SHOP) == [
        ("category", "desk", None, 2, 6, 8.0),
        ("category", "home", None, 2, 1, 6.0),
        ("category_week", "desk", MONDAY, 1, 2, 4.0),
        ("category_week", "desk", MONDAY + 7 * DAY, 1, 4, 4.0),
        ("category_week", "home", MONDAY, 2, 1, 6.0),
        ("total", None, None, 3, 7, 14.0),
        ("week", None, MONDAY, 2, 3, 10.0),
        ("week", None, MONDAY + 7 * DAY, 1, 4, 4.0),
    ]


def test_cohorts(result):
    assert result("repurchase_cohorts", **SHOP) == [
        (MONDAY, 0, 3, 3, 1.0, 21.0),
        (MONDAY, 1, 3, 1, 1 / 3, 5.0),
    ]


def test_net_sales_and_funnel(result):
    expected_sales = [
        (TODAY, 14, 0, 0, 14),
        (TODAY + 2 * DAY, 7, 7, 0, 0),
        (TODAY + 7 * DAY, 5, 0, 5, 0),
    ]
    assert result("net_daily_sales", **SHOP) == expected_sales
    expected_funnel = [
        (MONDAY, 3, 2, 1, 1, 0, 1 / 3),
        (MONDAY + 7 * DAY, 1, 0, 0, 0, 1, 0),
    ]
    assert result("order_status_funnel", **SHOP) == expected_funnel


def test_open_orders_forward_fills_days_without_changes(result):
    change_log = table(
        "order_id status total_amount __ts_ms __deleted",
        (1, "PAID", 2.0, NOON_MS),
        (2, "PAID", 3.0, NOON_MS),
        (2, "PAID", 3.0, NOON_MS + DAY_MS, True),
        (1, "SHIPPED", 2.0, NOON_MS + 2 * DAY_MS),
    )
    expected = [
        (TODAY, "PAID", 2, 5.0),
        (TODAY + DAY, "PAID", 1, 2.0),
        (TODAY + 2 * DAY, "SHIPPED", 1, 2.0),
    ]
    assert result("open_orders_daily", orders_raw=change_log) == expected


def stock(quantity, **extra_fields):
    return {"product_id": 1, "quantity": quantity, "updated_at": None, **extra_fields}


def test_schema_drift(result):
    files = [
        make_lake_object(
            "inventory",
            1,
            make_envelope(stock(1, shelf="a"), ts_ms=5),
            make_envelope({"product_id": 1, "quantity": 2}),
        ),
        make_lake_object("inventory", 2, make_envelope(stock(1, shelf=None), ts_ms=9)),
    ]
    assert result("schema_drift_report", lake_objects=files) == [
        ("inventory", "shelf", "unknown", 2, 2, 5, 9),
        ("inventory", "updated_at", "missing", 1, 1, NOON_MS, NOON_MS),
    ]


def test_changed_columns_and_before_image_mismatch(result):
    updates = [
        (stock(9), stock(8), 1),
        (stock(9), stock(8), 1),
        (stock(7), stock(6), 3),
        (stock(6), stock(6, x=1), 4),
    ]
    file = make_lake_object(
        "inventory",
        1,
        *[make_envelope(after, before, "u", ts_ms) for before, after, ts_ms in updates],
    )
    assert result("changed_columns", lake_objects=[file]) == [
        ("inventory", "", 1, 1),
        ("inventory", "quantity", 3, 1),
    ]
    assert result("before_image_breaks", lake_objects=[file]) == [
        (file["object_name"], 3, "inventory", 1, 3, 1)
    ]


def test_offset_gaps(result):
    records = [
        make_topic_record("t", offset, None, NOON + offset * DAY)
        for offset in (3, 4, 4, 8)
    ]
    actual = result(
        "topic_offset_gaps",
        topic_records=[*records, make_topic_record("t", 6, None, partition=1)],
    )
    assert actual == [("t", 0, 5, 7, 3, NOON + 4 * DAY, NOON + 8 * DAY)]


def test_reconciliation_reports_missing_and_duplicate_log_rows(result):
    loaded_file = make_lake_object(
        "users", 1, *[make_envelope({"user_id": user_id}) for user_id in (1, 2, 3)]
    )
    actual = result(
        "lake_raw_reconciliation",
        lake_objects=[
            loaded_file,
            make_lake_object("users", 2, make_envelope({"user_id": 4})),
        ],
        ingest_log=[loaded_file | {"loaded_at": NOON}],
        users_raw=table("user_id __op", (1, "c"), (3, "c"), (3, "c"), (5, "c")),
    )
    assert actual == [
        ("users", 2, "c", NOON_MS, 1, 0),
        ("users", 3, "c", NOON_MS, 1, 2),
    ]


def test_orphan_items_resolve_in_first_run_after_order_arrives(result):
    items_file = make_lake_object(
        "order_items",
        1,
        *[make_envelope({"order_item_id": n, "order_id": n}) for n in range(4)],
    )
    order_files = [
        make_lake_object(
            "orders",
            n,
            make_envelope({"order_id": n}),
            uploaded_at=NOON + timedelta(minutes=minutes),
        )
        for n, minutes in enumerate([4, 5, 10])
    ]
    run_times = [NOON + timedelta(minutes=minutes) for minutes in (5, 10, 15)]
    expected = [
        (1, 1, run_times[0], run_times[1], False),
        (2, 2, run_times[0], run_times[2], True),
        (3, 3, run_times[0], None, True),
    ]
    assert (
        result("orphan_heal_times", lake_objects=[items_file, *order_files]) == expected
    )


def test_freshness_flags_older_pending_change_as_stale_and_counts_all_routed_topics(
    result,
):
    actual = result(
        "source_freshness",
        {"as_of": NOON},
        orders_raw=[{"order_id": 1}],
        products_raw=[{"product_id": 1}],
        lake_objects=[
            make_lake_object(
                "orders",
                1,
                make_envelope({"order_id": 2}, ts_ms=NOON_MS - 17 * 3_600_000),
            )
        ],
        topic_records=[
            make_topic_record(topic, 0, make_envelope({"user_id": 1}))
            for topic in ("shop.eu.users", "other.users")
        ],
    )
    assert actual == [
        ("orders", 1, 0, NOON, datetime(2026, 3, 31, 19), 61_200, True),
        ("products", 0, 0, NOON, None, 0, False),
        ("users", 0, 1, None, NOON, 0, False),
    ]
