"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from changelake.errors import MissingCheckpointError
from changelake.functions.times import utc_now
from changelake.jobs import all_jobs
from changelake.plans.catch_up import topics_to_product_sales
from changelake.plans.ingest.load import ingest
from changelake.sources.dataset import stream_table
from changelake.sources.files import Folder
from changelake.sources.lake import FolderLake
from changelake.sources.topics import from_kafka_rows, build_kafka_options
from changelake.sources.warehouse import Warehouse
from changelake.streaming.landing import LandingWriter, land_topics_to_lake
from changelake.streaming.orders import stream_current_orders, stream_unpaid_orders
from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    NOON,
    NOON_MS,
    append_table_file,
    assert_matches_definition,
    make_envelope,
    fail_after,
    make_dataframe,
    make_topic_record,
    rows,
    write_data_dir,
)

ORDERS_TOPIC = "shop.public.orders"
MINUTE_MS = 60_000
STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]
STREAMED_TABLES = {
    "stream_product_sales": ["order_items_raw", "products_raw", "inventory_raw"]
}


def read_landed_files(lake_dir, table):
    paths = sorted(Path(lake_dir).glob(f"raw/{table}/dt=*/**/[!.]*"))
    return [path.read_text().splitlines() for path in paths if path.is_file()]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_batches_and_restarts_do_not_change_results(
    spark, tmp_path, output, name
):
    tables = generate_edge_case_tables(seed=2)
    input_names = STREAMED_TABLES.get(name, ["topic_records"])
    stream_records = {
        table: Random(0).sample(tables[table], len(tables[table]))
        for table in input_names
    }
    data_dir = write_data_dir(
        tmp_path / "data",
        **{table: tables[table] for table in tables.keys() - stream_records},
    )
    for batch in range(3):
        for table, records in stream_records.items():
            append_table_file(data_dir, table, records[batch::3])
        result_df = all_jobs()[name](spark, data_dir, output)
    assert result_df.count() > 0
    assert_matches_definition(result_df, data_dir, name)


@pytest.mark.parametrize("died_after", ["overwrite_parts", "note_progress"])
@pytest.mark.parametrize(
    "name", ["stream_topic_sessions", "stream_change_rates", "stream_stockout_alerts"]
)
def test_batch_replay_is_idempotent(
    spark, odd_dir, output, monkeypatch, name, died_after
):
    fail_after(monkeypatch, Warehouse, died_after)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        all_jobs()[name](spark, odd_dir, output)
    assert_matches_definition(all_jobs()[name](spark, odd_dir, output), odd_dir, name)


@pytest.mark.parametrize(
    ("name", "tables"), [("stream_product_sales", 4), ("stream_daily_sales", 3)]
)
def test_failures_between_table_writes_do_not_double_count(
    spark, tmp_path, output, monkeypatch, name, tables
):
    source_tables = generate_edge_case_tables(seed=3)
    data_dir = write_data_dir(tmp_path / "data")
    for batch in range(2):
        for table in STREAMED_TABLES.get(name, ["topic_records"]):
            append_table_file(data_dir, table, source_tables[table][batch::2])
        for completed_writes in range(1, batch * tables):
            fail_after(monkeypatch, Warehouse, "overwrite_parts", completed_writes)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                all_jobs()[name](spark, data_dir, output)
        result_df = all_jobs()[name](spark, data_dir, output)
    assert_matches_definition(result_df, data_dir, name)


def test_restart_with_missing_checkpoint_raises(spark, odd_dir, warehouse, output):
    warehouse.note_progress("current_orders", last_batch=3)
    with pytest.raises(MissingCheckpointError):
        stream_current_orders(spark, odd_dir, output)


def test_unpaid_flag_is_set_at_deadline_and_retracted_by_late_arriving_payment(
    spark, tmp_path, output
):
    def process_event(order_id, status, op, minute):
        value = make_envelope(
            {"order_id": order_id, "status": status},
            op=op,
            ts_ms=NOON_MS + minute * MINUTE_MS,
        )
        append_table_file(
            tmp_path, "topic_records", [make_topic_record(ORDERS_TOPIC, minute, value)]
        )
        return rows(stream_unpaid_orders(spark, str(tmp_path), output), "order_id")

    assert process_event(1, "CREATED", "c", 0) == []
    assert process_event(2, "CREATED", "c", 30) == [(1,)]
    assert process_event(1, "PAID", "u", 31) == [(1,)]
    assert process_event(1, "PAID", "u", 29) == []


def test_malformed_records_are_quarantined(spark, tmp_path, output):
    # The malformed value is synthetic test data.
    values = ["{cut", None, "{}"]
    append_table_file(
        tmp_path,
        "topic_records",
        [make_topic_record(ORDERS_TOPIC, n, value) for n, value in enumerate(values)],
    )
    assert stream_current_orders(spark, str(tmp_path), output).count() == 0
    assert rows(
        Warehouse(spark, output).read("malformed_records"),
        "record_offset",
        "record_value",
    ) == [(0, "{cut")]


def test_landed_files_respect_line_limit_and_preserve_offset_order(
    spark, tmp_path, output
):
    for start_offset in (0, 60):
        offsets = Random(start_offset).sample(
            range(start_offset, start_offset + 60), 60
        )
        append_table_file(
            tmp_path,
            "topic_records",
            [
                make_topic_record(ORDERS_TOPIC, n, str(n), partition=n % 2)
                for n in offsets
            ],
        )
        records_df = stream_table(spark, tmp_path, "topic_records")
        LandingWriter(spark, output, lines_per_file=5).start(
            records_df, None
        ).awaitTermination()
    files = read_landed_files(output, "orders")
    values = [int(line) for file in files for line in file]
    assert max(map(len, files)) == 5
    assert [[n for n in values if n % 2 == partition] for partition in (0, 1)] == [
        list(range(partition, 120, 2)) for partition in (0, 1)
    ]


def test_batches_of_any_size_land_as_plain_files_that_load_in_offset_order(
    spark, tmp_path, warehouse
):
    lake_dir = tmp_path / "lake"
    for offsets in (Random(0).sample(range(60), 60), [60]):
        append_table_file(
            tmp_path,
            "topic_records",
            [
                make_topic_record(ORDERS_TOPIC, n, make_envelope({"order_id": n}))
                for n in offsets
            ],
        )
        records_df = stream_table(spark, tmp_path, "topic_records")
        LandingWriter(
            spark, lake_dir, lines_per_file=5, after=datetime(2100, 1, 1)
        ).start(records_df, None).awaitTermination()
    file_names = [
        path.name for path in sorted(lake_dir.glob("raw/orders/dt=2100-01-01/**/[!.]*"))
    ]
    assert len(file_names) > 12 and file_names == [
        f"000000_{micros:06d}.jsonl" for micros in range(1, len(file_names) + 1)
    ]
    ingest(FolderLake(spark, lake_dir), warehouse)
    assert rows(warehouse.read("orders_raw"), "__seq", "order_id") == [
        (n + 1, n) for n in range(61)
    ]


def test_landed_files_respect_byte_limit(spark, tmp_path, output):
    append_table_file(
        tmp_path,
        "topic_records",
        [make_topic_record(ORDERS_TOPIC, n, f"{n:099d}") for n in range(10)],
    )
    records_df = stream_table(spark, tmp_path, "topic_records")
    LandingWriter(spark, output, bytes_per_file=300).start(
        records_df, None
    ).awaitTermination()
    assert [list(map(int, file)) for file in read_landed_files(output, "orders")] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8],
        [9],
    ]


def test_landing_idles_until_a_topic_matches(spark, tmp_path, output):
    append_table_file(
        tmp_path, "topic_records", [make_topic_record(ORDERS_TOPIC, 0, "unwanted")]
    )
    query = LandingWriter(spark, output, r"depot\..*").start(
        stream_table(spark, tmp_path, "topic_records"), "1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and not Path(output, "raw").exists()
        append_table_file(
            tmp_path, "topic_records", [make_topic_record("depot.bins", 0, "wanted")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_landed_files(output, "*") == [["wanted"]]


@pytest.mark.parametrize("moves_done", [1, 2, 3])
def test_landing_is_exactly_once_after_failure_between_file_moves(
    spark, tmp_path, output, monkeypatch, moves_done
):
    values = {ORDERS_TOPIC: "a", "shop._odd name+%=": "b", "shop.": "c"}
    append_table_file(
        tmp_path,
        "topic_records",
        [make_topic_record(topic, 0, value) for topic, value in values.items()],
    )
    start_date = utc_now().date()
    fail_after(monkeypatch, Folder, "move", moves_done)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        land_topics_to_lake(spark, str(tmp_path), output)
    lines_df = land_topics_to_lake(spark, str(tmp_path), output)
    assert rows(lines_df, "table_name", "line") == [
        ("", "c"),
        ("_odd name+%=", "b"),
        ("orders", "a"),
    ]
    assert all(start_date <= day <= utc_now().date() for (day,) in rows(lines_df, "dt"))


def test_kafka_rows_are_converted_to_topic_records_schema(spark):
    kafka_df = spark.sql(
        "select 'shop.x' as topic, 2 as partition, 7L as offset, null as key, binary('é') as value, "
        f"timestamp_millis({NOON_MS}) as timestamp"
    )
    expected_df = make_dataframe(
        spark, "topic_records", [make_topic_record("shop.x", 7, "é", NOON, partition=2)]
    )
    assert (from_kafka_rows(kafka_df).dtypes, rows(from_kafka_rows(kafka_df))) == (
        expected_df.dtypes,
        rows(expected_df),
    )
    options = build_kafka_options("broker:9092", batch_size=50)
    assert options.items() >= {
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "50"),
    }
