"""Test suffix array construction and substring deduplication against naive sorting and a sliding-window scan."""

import heapq
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm import induced_sort, queries
from changelake.llm.repeats import remove_duplicate_substrings
from changelake.llm.spill import ScratchSpace, SpillingQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    sha256,
)
from tests.support import rows


def get_suffixes_with_lcp(text: bytes, scratch: ScratchSpace) -> list[tuple[int, int]]:
    blocks = induced_sort.build_suffix_array(np.frombuffer(text, np.uint8), scratch)
    return [
        pair
        for positions, lcp in blocks
        for pair in zip(positions.tolist(), lcp.tolist(), strict=True)
    ]


def brute_force_repeats(docs: list[tuple], window_bytes: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window_bytes + 1):
            if data[start : start + window_bytes] in seen:
                is_duplicate[start : start + window_bytes] = True
            seen.add(data[start : start + window_bytes])
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                doc_id,
                len(data),
                list(map(tuple, spans)),
                np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return results


@settings(max_examples=150, deadline=None)
@given(
    st.binary(max_size=40) | st.text("abc", max_size=60).map(str.encode),
    st.integers(1, 4),
    st.integers(2, 99),
)
def test_suffix_array_and_lcp_match_naive_sort(
    tmp_path_factory, pattern, repetitions, block_rows
):
    text = pattern * repetitions
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    pairs = zip(order, [len(text), *order], strict=False)
    with pytest.MonkeyPatch.context() as patch, ScratchSpace(
        str(tmp_path_factory.getbasetemp()), 500
    ) as scratch:
        patch.setattr(induced_sort, "BLOCK_ROWS", block_rows)
        assert get_suffixes_with_lcp(text, scratch) == [
            (a, len(os.path.commonprefix([text[a:], text[b:]]))) for a, b in pairs
        ]


def test_sort_spills_to_disk_when_shard_exceeds_memory_limit(tmp_path):
    text = generate_text(1, 60_000).encode()
    with ScratchSpace(str(tmp_path), len(text) // 20) as scratch:
        suffixes = get_suffixes_with_lcp(text, scratch)
    assert scratch.spilled_bytes > 10 * len(text) and not list(tmp_path.iterdir())
    assert sorted(start for start, _ in suffixes) == list(range(len(text)))
    for (prev_start, _), (next_start, lcp) in zip(suffixes, suffixes[1:], strict=False):
        assert (
            text[prev_start : prev_start + lcp] == text[next_start : next_start + lcp]
        )
        assert (
            text[prev_start : prev_start + lcp + 1]
            > text[next_start : next_start + lcp + 1]
        )


def test_spilling_queue_pops_in_priority_order(tmp_path):
    rng, heap = random.Random(1), []
    keys = iter(rng.sample(range(-50_000, 50_000), 20_000))
    with ScratchSpace(str(tmp_path), 4000) as scratch:
        queue = SpillingQueue(scratch, 2, 16)
        for _ in range(400):
            pushed = sorted(
                [key, -key]
                for _, key in zip(range(rng.randint(1, 40)), keys, strict=False)
            )
            queue.push(np.array(pushed))
            heap = list(heapq.merge(heap, pushed))
            popped = queue.peek()[: rng.randint(1, 20)].tolist()
            queue.pop(len(popped))
            assert popped and popped == heap[: len(popped)]
            del heap[: len(popped)]
        assert (
            np.concatenate(list(queue.drain())).tolist() == heap
            and scratch.spilled_bytes
        )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"hot_fragments": 0},
        {"queue_bytes": 2000},
        {"window_bytes": 9},
        {"window_bytes": 41},
    ],
    ids=str,
)
def test_edge_case_texts_match_brute_force(spark, options):
    rng = random.Random(1)
    passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    slice_bounds = (sorted(rng.sample(range(len(passage)), 2)) for _ in range(300))
    texts = [
        f"{generate_text(seed, 9)}{passage[start:end]}é{generate_text(-seed, 4)}"
        for seed, (start, end) in enumerate(slice_bounds, 3)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 100,
        "a" * 5000,
        "ab" * 50 + "a",
        "漢字 " * 70,
        long_text,
        long_text[:99],
        long_text[500:600],
    ]
    texts += [
        long_text[1000:1060],
        long_text[1060:1120],
        f"{long_text[:9000]}!{long_text[9001:]}",
        generate_text(3, 300, "ab"),
    ]
    expected = brute_force_repeats(
        list(enumerate(texts)), options.get("window_bytes", 100)
    )
    assert (
        rows(remove_duplicate_substrings(documents(spark, texts), **options))
        == expected
    )


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    text = generate_text(1, 40)
    docs_df = documents(spark, [text, text, "a", text, text], [1, 1, 1, None, 2])
    assert rows(remove_duplicate_substrings(docs_df)) == brute_force_repeats(
        [(1, text), (2, text)]
    )


def test_sample_documents_match_brute_force(spark, shop_dir):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            read_rows(shop_dir, "documents", "doc_id", "text")
        )
    ]
    assert rows(queries.repeated_passages(spark, shop_dir)) == expected
