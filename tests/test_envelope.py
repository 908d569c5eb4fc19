"""Tests for decoding CDC envelopes. The malformed payloads are synthetic test data."""

from datetime import datetime

import pytest

from changelake.functions.envelope import to_change_rows, is_event, parse_envelopes
from changelake.session import create_local_df
from changelake.tables import ORDERS
from tests.support import make_envelope, get_physical_plan, rows

VALID_ENVELOPE = '{"after":{"order_id":1}}'
LINES_BY_KIND = {
    "event": [
        *[
            VALID_ENVELOPE,
            f" {VALID_ENVELOPE}\t",
            '{"after":{"unknown":null}}',
            '{"after":{ },"before":{"order_id":1}}',
        ],
        *[
            '{"before":{}}',
            '{"after":{"order_id":"one"}}',
            '{"after":{"price":[],"order_id":1},"ts_ms":"noon"}',
        ],
    ],
    "no_row": [
        "{}",
        '{"after":{}}',
        '{"after":null,"before":null,"op":"t"}',
        '{"After":{"order_id":1}}',
    ],
    "blank": [""],
    "malformed": [
        *[VALID_ENVELOPE[:length] for length in range(1, len(VALID_ENVELOPE))],
        *[
            VALID_ENVELOPE + suffix
            for suffix in (
                VALID_ENVELOPE,
                f",{VALID_ENVELOPE}",
                " x",
                "}",
                ",",
                "]}",
                '],"more":[{}',
                ',{"__end":"0"}]}',
            )
        ],
        *[
            "retrying",
            "null",
            "12",
            '"text"',
            f"[{VALID_ENVELOPE}]",
            "[]",
            "﻿" + VALID_ENVELOPE,
            VALID_ENVELOPE.replace('"', "'"),
        ],
        *[
            VALID_ENVELOPE.replace("1", value)
            for value in ("NaN", "01", "1,", '"raw\ttab"', "1/**/")
        ],
    ],
}


def parse_envelope_lines(spark, *lines):
    return parse_envelopes(
        create_local_df(spark, [(line,) for line in lines], "line string"), "line"
    )


def decoded(spark, line):
    return to_change_rows(parse_envelope_lines(spark, line), ORDERS).first()


@pytest.mark.parametrize("kind", LINES_BY_KIND)
def test_envelope_must_be_a_single_json_object(spark, kind):
    assert dict(
        rows(parse_envelope_lines(spark, *LINES_BY_KIND[kind]), "line", "kind")
    ) == dict.fromkeys(LINES_BY_KIND[kind], kind)


@pytest.mark.parametrize("after", [None, {}])
def test_delete_uses_before_image(spark, after):
    row = decoded(
        spark, make_envelope(after, {"order_id": 4, "status": "PAID"}, op="d")
    )
    assert (row.order_id, row.status, row["__deleted"]) == (4, "PAID", True)


def test_all_null_after_image_does_not_fall_back_to_before_image(spark):
    assert (
        decoded(spark, make_envelope({"order_id": None}, {"order_id": 4})).order_id
        is None
    )


def test_change_without_op_or_timestamp_is_not_marked_deleted(spark):
    row = decoded(spark, VALID_ENVELOPE)
    assert (row["__op"], row["__ts_ms"], row["__deleted"], row.created_at) == (
        None,
        None,
        False,
        None,
    )


@pytest.mark.parametrize(
    "time",
    [
        datetime(2026, 3, 8, 2, 30, 0, 123457),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ],
)
def test_timestamps_keep_microsecond_precision_in_any_timezone(spark, time):
    assert decoded(spark, make_envelope({"created_at": time})).created_at == time


def test_decoding_preserves_strings_and_amounts(spark):
    row = decoded(
        spark,
        make_envelope(
            {"status": ' "é"\\\n😀 ', "total_amount": 99999999.99, "channel": "app"}
        ),
    )
    assert (row.status, row.total_amount) == (' "é"\\\n😀 ', 99999999.99)


def test_filters_do_not_duplicate_json_parsing(spark):
    lines_df = spark.range(1).selectExpr("cast(id as string) as line")
    changes_df = to_change_rows(
        parse_envelopes(lines_df, "line").filter(is_event()), ORDERS
    ).dropna()
    assert get_physical_plan(changes_df).count("from_json(") == 2


def test_unknown_field_matching_another_tables_column_is_ignored(spark):
    row = decoded(
        spark,
        make_envelope(
            {"price": {"net": [1]}, "order_id": 4, "quantity": "many", "status": "PAID"}
        ),
    )
    assert (row.order_id, row.status, row["__op"]) == (4, "PAID", "c")
