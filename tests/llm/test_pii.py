"""Test rule-based PII detection against reference regexes, and the tree model on unseen values.

Every address, number and secret in this file is synthetic test data.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm import queries
from changelake.llm.pii import detect_pii, fit_pii_model
from changelake.llm.pii_candidates import MODEL_BASED_KINDS, find_rule_based_spans
from changelake.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    sha256,
)
from tests.support import rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- ()é٣01",
    "b@c.d",
    "255.",
    "256.",
    "0001.",
    "1.2.3",
    "4111 1111 1111 1111",
    "+49 30",
    "000000",
]


def reference_pii_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        generate_synthetic_examples(
            documents(
                spark,
                [*EDGE_CASE_TEXTS, *(generate_text(seed, 50) for seed in range(90))],
            )
        )
    )


def redacted(spark, model, texts: list) -> list:
    return [
        text
        for _, text in rows(
            detect_pii(documents(spark, texts), model), "doc_id", "redacted"
        )
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    assert find_rule_based_spans(text) == reference_pii_spans(text)


def test_model_detects_pii_missed_by_rules(spark, model):
    cases = {
        "😀 Write to jo@example.com or 192.0.2.7.": "😀 Write to <EMAIL> or <IP>.",
        "You can call (212) 555-0142 after six": "You can call <TELEPHONE> after six",
        "it is jane [at] example [dot] org now": "it is <MAILBOX> now",
        "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN <ACCOUNT> please",
        "SSN: 219-09-9999": "SSN: <IDENTITY>",
        "from 2001:db8:85a3::7334 today": "from <HOST> today",
        "use password=hq7Lk2mZ0p there": "use password=<SECRET> there",
        "both +1 (212) 555-0142 4111111111111111 at once": "both <TELEPHONE> <ACCOUNT> at once",
        "phone: 2125550142": "phone: <TELEPHONE>",
    }
    assert redacted(spark, model, list(cases)) == list(cases.values())


def test_hard_negatives_and_edge_case_texts_are_not_redacted(spark, model):
    texts = [
        "order: 2125550142",
        "on 2024-03-17 at 12:30:45",
        "commit " + "3fa9c0de" * 5,
        "ISBN 978-3-1614-8410-0",
    ]
    texts += [
        "from 1914-1918 some 1 250 000 left",
        "version 10.0.19045.3803",
        "Note: something",
        *EDGE_CASE_TEXTS,
    ] * 2
    assert redacted(spark, model, texts) == texts


def test_very_long_texts_are_fully_scanned(spark, model):
    prefixes = [
        "a" * 500_000,
        "0" * 500_000,
        "0" * 5000 + ".1.1.256",
        "a at b." * 30_000,
        "1 " * 1000,
        generate_text(1, 300_000),
    ]
    redacted_texts = redacted(
        spark, model, [f"{prefix}\njo@example.com" for prefix in prefixes]
    )
    assert all(text.endswith("\n<EMAIL>") for text in redacted_texts)


def test_precision_and_recall_on_unseen_examples(spark, model):
    unseen_df = generate_synthetic_examples(
        documents(spark, [generate_text(-seed, 50, "qrstuvw") for seed in range(100)]),
        examples=1500,
    )
    result = detect_pii(unseen_df, model).collect()
    is_correct = [
        span in row.spans
        for row in result
        for span in row.pii_spans
        if span.kind in MODEL_BASED_KINDS
    ]
    is_detected = [
        span[1:] in [predicted[1:] for predicted in row.pii_spans]
        for row in result
        for span in row.spans
    ]
    assert (
        sum(is_correct) / len(is_correct) > 0.96
        and sum(is_detected) / len(is_detected) > 0.9
    )


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained_model = fit_pii_model(generate_synthetic_examples(documents(spark, [])))
    assert redacted(spark, untrained_model, ["jo@example.com (212) 555-0142"]) == [
        "<EMAIL> (212) 555-0142"
    ]


def test_sample_documents_match_reference_patterns(spark, shop_dir):
    docs = sorted(read_rows(shop_dir, "documents", "doc_id", "text"))
    for (doc_id, text), actual in zip(
        docs, rows(queries.document_pii(spark, shop_dir)), strict=True
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert actual[:-1] == (doc_id, *counts, sha256(",".join(expected_spans)))
        assert [
            span
            for span in actual[-1].split(",")
            if span.startswith(tuple(REFERENCE_PATTERNS))
        ] == expected_spans
        assert not actual[-1] or re.search(
            r"@|[0-9.]{7}|[0-9]-[0-9]|[0-9a-fA-F]{16}", text
        )
