"""Tests for benchmark contamination detection, using a brute-force search as the reference."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm import queries
from changelake.llm.decontamination import BENCHMARK_SHARD_BYTES, find_contamination
from changelake.llm.texts import TextBatch
from changelake.llm.wu_manber import PatternSet
from changelake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    sha256,
)
from tests.support import sort_rows, get_physical_plan, rows


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words, hit_positions, hit_items = tokenize_words(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if (ngram := words[start : start + length]) in ngram_index:
                hit_positions.update(range(start, start + length))
                hit_items |= ngram_index[ngram]
        item_ids = sorted(map(str, hit_items - {None}))
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return sort_rows(results)


@settings(max_examples=150, deadline=None)
@given(
    st.text("ab\0", max_size=90),
    st.lists(st.tuples(st.integers(0, 99), st.integers(1, 80)), max_size=8),
)
def test_pattern_set_finds_all_occurrences(text, pattern_spans):
    data = (text * 9).encode()
    patterns = sorted(
        {(data + b"ab" * 90)[start : start + size] for start, size in pattern_spans}
    )
    pattern_set = PatternSet(TextBatch.of(pa.array(patterns, pa.binary())))
    matches = [
        pair
        for chunk in pattern_set.occurrences(np.frombuffer(data, np.uint8))
        for pair in zip(*chunk, strict=True)
    ]
    positions = range(len(data))
    assert sorted(matches) == [
        (pos, i)
        for pos in positions
        for i, pattern in enumerate(patterns)
        if data.startswith(pattern, pos)
    ]


@pytest.mark.parametrize("benchmark_bytes", [BENCHMARK_SHARD_BYTES, 150])
def test_edge_cases_match_brute_force(spark, benchmark_bytes):
    item_words = generate_text(1, 20).split()
    ngram = " ".join(item_words[:13])
    items = [
        (2, " ".join(item_words)),
        (10, ngram),
        (10, ngram),
        (3, "Größe, ÉTÉ"),
        (4, "x"),
        (5, "?!"),
        (6, None),
    ]
    items += [(None, "two blanks"), (7, "la " * 15)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:7]),
        " ".join(item_words[7:19]),
        "; ".join(item_words).upper(),
        f"q{ngram}",
        "größe été",
        f"{ngram} {generate_text(2, 247)}",
        f"{ngram} {generate_text(2, 248)}",
        f"{generate_text(3, 100_000)} {ngram}",
        "la " * 5000,
        ngram,
        ngram,
    ]
    ids = [*range(len(texts) - 2), None, None]
    benchmark = create_local_df(spark, items, "item_id long, text string")
    docs = documents(spark, texts, ids).coalesce(1).sortWithinPartitions("doc_id")
    actual = find_contamination(docs, benchmark, benchmark_bytes=benchmark_bytes)
    expected = brute_force_contamination(list(zip(ids, texts, strict=True)), items)
    assert (
        rows(actual, "doc_id", "n_words", "hit_words", "item_ids", "contaminated")
        == expected
    )


def test_empty_benchmark_keeps_all_documents_in_single_pass(spark):
    docs = create_local_df(
        spark, enumerate(EDGE_CASE_TEXTS), "doc_id long, text string"
    )
    clean_docs = find_contamination(
        docs, create_local_df(spark, [], "item_id long, text string")
    ).filter("not contaminated")
    assert get_physical_plan(clean_docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_docs)
    assert clean_docs.count() == len(EDGE_CASE_TEXTS)


def test_sample_documents_match_brute_force(spark, shop_dir):
    docs = read_rows(shop_dir, "documents", "doc_id", "text")
    items = read_rows(shop_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, contaminated in brute_force_contamination(
            docs, items
        )
    ]
    assert rows(queries.benchmark_contamination(spark, shop_dir)) == expected
    assert any(row[-1] for row in expected)
