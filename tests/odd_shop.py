"""Generate a small shop dataset full of edge cases. All data is synthetic, including the malformed lines.

IDs and timestamps are drawn from small pools, so ties, duplicates, orphaned rows and boundary values are common.
Key 1 is a hot key with about a third of the rows in every table.
"""

import json
from datetime import datetime, timedelta
from random import Random

from changelake.functions.times import epoch_millis
from changelake.sources.lake import object_name
from changelake.tables import SOURCE_TABLES, STATUSES, TIMESTAMP_TYPE, SourceTable
from tests.support import to_json

# Job cutoffs, a Monday midnight, and a 02:30 that falls in the daylight saving gap in some time zones.
BASE_TIMESTAMPS = [datetime(2026, 3, day) for day in (1, 2, 16, 23, 30)] + [
    datetime(2026, 1, 26),
    datetime(2026, 3, 8, 2, 30),
]
TIME_OFFSETS_MS = [0, 0, 1, -1, 600_000, 600_001, 1_800_000, 1_800_001, 86_400_000]
# Large enough to spread IDs across several partitions of a merged table.
ID_STEP = (1 << 19) - 1
EDGE_CASE_STRINGS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    "NULL",
    'x,"y"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "é",
    "É",
    "캠핑😀",
    "#",
]
EDGE_CASE_AMOUNTS = [
    0.0,
    0.01,
    0.02,
    0.1,
    0.2,
    1.15,
    -1.15,
    -0.01,
    33962.3,
    99999999.99,
]
MALFORMED_LINES = [
    "plain text",
    "[1]",
    "null",
    "7",
    '"text"',
    "{'op':'c'}",
    '{"op":"c",}',
    "{",
    "}",
]
OTHER_TOPICS = [
    "shop.heartbeat",
    "shop",
    "shop.",
    "SHOP.public.orders",
    "shopfloor.public.orders",
    "shop.old.orders",
]


def generate_edge_case_tables(seed: int, size: int = 150) -> dict[str, list[dict]]:
    rng = Random(seed)
    sequence_numbers = iter(rng.sample(range(1, 20 * size), 5 * size))
    tables = {
        table.log: [
            {**row, "__seq": next(sequence_numbers)}
            for row in _random_change_log(rng, table, size)
        ]
        for table in SOURCE_TABLES
    }
    objects = _random_lake_objects(rng, size // 2)
    ingested_names = [obj["object_name"] for obj in objects[::3]] + [
        object_name("orders", datetime(2026, 1, 1))
    ]
    return tables | {
        "lake_objects": objects,
        "ingest_log": [
            {"object_name": name, "loaded_at": _random_timestamp(rng)}
            for name in ingested_names
        ],
        "topic_records": _random_topic_records(rng, 4 * size),
        "latency_log": _random_latency_log(rng),
        "test_runs": _random_test_runs(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        milliseconds=rng.choice(TIME_OFFSETS_MS)
    )


def _maybe_null[T](rng: Random, value: T) -> T | None:
    return None if rng.random() < 0.08 else value


def _random_value(rng: Random, column: str, data_type: str) -> object:
    if column.endswith("_id"):
        return (
            1
            if rng.random() < 1 / 3
            else rng.randint(-1, 80 if column == "order_item_id" else 16) * ID_STEP
        )
    if column == "status":
        return rng.choice([*STATUSES, *["CREATED"] * 5, "paid", " PAID", ""])
    if column == "email":
        return rng.choice(EDGE_CASE_STRINGS) + rng.choice(["", " ", *"0123456789"])
    if data_type == TIMESTAMP_TYPE:
        return _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, -1])
        )
    return rng.choice(
        {
            "bigint": [-2, 0, 0, 1, 2, 3, 9],
            "double": EDGE_CASE_AMOUNTS,
            "string": EDGE_CASE_STRINGS,
        }[data_type]
    )


def _random_row(rng: Random, table: SourceTable) -> dict:
    return {
        name: _maybe_null(rng, _random_value(rng, name, data_type))
        for name, data_type in table.types.items()
    }


def _random_change_log(rng: Random, table: SourceTable, size: int) -> list[dict]:
    changes: list[dict] = []
    for _ in range(size):
        op = _maybe_null(rng, rng.choice("rcuuud"))
        cdc_metadata = {
            "__op": op,
            "__deleted": op == "d",
            "__ts_ms": _maybe_null(rng, epoch_millis(_random_timestamp(rng))),
        }
        new_change = _random_row(rng, table) | cdc_metadata
        earlier_change = rng.choice(changes or [new_change])
        changes.append(
            rng.choice(
                [new_change] * 6 + [earlier_change, earlier_change | cdc_metadata]
            )
        )
    return changes


def _random_row_image(rng: Random, table: SourceTable) -> dict | None:
    row = {
        name: value
        for name, value in _random_row(rng, table).items()
        if rng.random() > 0.03
    }
    mistyped_fields = {
        "quantity": [],
        "user_id": {"id": 1},
        "price": "free",
        "status": False,
        "order_item_id": 0.5,
    }
    unknown_fields = {"extra": {"deep": [1, "}"]}, "Email": 5}
    unknown_fields |= {
        name: value
        for name, value in mistyped_fields.items()
        if name not in table.types
    }
    return rng.choice(
        [row] * 12
        + [row | unknown_fields, unknown_fields | row, {"extra": None}, {}, None, None]
    )


def _random_envelope_lines(rng: Random, table: SourceTable, count: int) -> list[str]:
    """Generate valid and malformed CDC envelopes. Some chain from the previous after image, and some are duplicates."""
    lines: list[str] = []
    last_image = None
    for _ in range(count):
        ts_ms = epoch_millis(_random_timestamp(rng))
        before = rng.choice([last_image, _random_row_image(rng, table)])
        after = _random_row_image(rng, table)
        last_image = rng.choice([after, after, before])
        fields = {
            "before": before,
            "after": last_image,
            "source": {"ts_ms": ts_ms - rng.randint(-5, 900)},
        }
        fields |= {"op": rng.choice("rccccuuudt"), "ts_ms": _maybe_null(rng, ts_ms)}
        envelope = {
            name: value for name, value in fields.items() if rng.random() > 0.04
        }
        line = to_json(envelope, ensure_ascii=rng.random() < 0.5)
        corrupt_variants = [
            line[:-1],
            line[:30],
            line + line,
            f"{line},{line}",
            f"{line} x",
            line + "}",
        ]
        malformed_line = rng.choice([*MALFORMED_LINES, "", *corrupt_variants])
        lines.append(
            rng.choice(
                [line] * 20
                + [
                    line.replace("{}", "{ }"),
                    rng.choice(lines or [line]),
                    malformed_line,
                ]
            )
        )
    return lines


def _random_lake_objects(rng: Random, count: int) -> list[dict]:
    objects = []
    for i in range(count):
        table = rng.choice(SOURCE_TABLES)
        written_at = datetime(2026, 3, 31) + timedelta(
            hours=rng.randint(0, 90), microseconds=i
        )
        paddings = ["{}", "{}", " \t{} ", "\n{}"]
        lines = [
            rng.choice(paddings).format(line)
            for line in _random_envelope_lines(rng, table, rng.randint(0, 9))
        ]
        midnight_offset = timedelta(microseconds=rng.choice([0, -1, 1, 3 * 10**8]))
        objects.append(
            {
                "object_name": object_name(
                    rng.choice([table.name] * 8 + ["orders_audit", "007"]), written_at
                ),
                "uploaded_at": datetime(2026, 4, rng.randint(1, 4)) + midnight_offset,
                "content": rng.choice(["\n", "\r\n"]).join(lines)
                + rng.choice(["", "", "\n"]),
            }
        )
    return objects


def _random_topic_records(rng: Random, count: int) -> list[dict]:
    records, offsets = [], {}
    for table in SOURCE_TABLES:
        for line in _random_envelope_lines(rng, table, count // len(SOURCE_TABLES)):
            topic = rng.choice(
                [f"shop.public.{table.name}"] * 7 + [rng.choice(OTHER_TOPICS)]
            )
            partition = rng.randint(0, 1)
            step = rng.choice([1, 1, 1, 1, 1, 2, 5000])
            offset = offsets[topic, partition] = (
                offsets.get((topic, partition), 4080) + step
            )
            record_ts = _random_timestamp(rng) + timedelta(
                microseconds=rng.choice([0, 0, 1, 999])
            )
            metadata = {
                "topic": topic,
                "partition_id": partition,
                "record_offset": offset,
                "record_ts": record_ts,
            }
            records += [
                metadata | {"record_value": _maybe_null(rng, line)}
            ] * rng.choice([1, 1, 1, 1, 2])
    rng.shuffle(records)
    return records


def _random_run_times(rng: Random) -> list[datetime]:
    return [
        datetime(2026, 3, 7, 23) + timedelta(minutes=5 * step)
        for step in range(60)
        if rng.random() < 0.7
    ]


def _random_latency_log(rng: Random) -> list[dict]:
    return [
        {
            "run_ts": run_ts,
            "table_name": name,
            "event_count": rng.randint(1, 9),
            "avg_latency_seconds": 10.0,
            "max_latency_seconds": rng.choice(
                [-3.0, 20.5, 600.0, 600.001, 600.5, 601.5]
            ),
            "p95_latency_seconds": rng.choice([-3.0, 20.0]),
        }
        for run_ts in _random_run_times(rng)[3:]
        for name in rng.sample(["orders", "Orders", "users", "é"], 3)
    ]


def _random_test_runs(rng: Random) -> list[dict]:
    def generate_results_json() -> str:
        ids = rng.sample(["test.a", "test.B", "test.é", "model.a", "tests.a"], 4)
        statuses = ["pass", "fail", "fail", "fail", "error", "warn", "skipped", "FAIL"]
        entries = [
            {
                "unique_id": unique_id,
                "status": rng.choice(statuses),
                "failures": rng.choice([None, 0, 7]),
            }
            for unique_id in ids
        ]
        return json.dumps({"results": entries})

    def generate_file_content() -> str | None:
        return rng.choice(
            [generate_results_json()] * 15
            + [None, "{}", '{"results": []}', generate_results_json()[:-1]]
        )

    return [
        {"run_ts": run_ts, "results_json": generate_file_content()}
        for run_ts in _random_run_times(rng)
    ]
