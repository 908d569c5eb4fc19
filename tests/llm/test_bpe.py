"""Tests for BPE encoding, decoding and token attribution, using the tokenizers library as the reference."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from changelake.llm import queries
from changelake.llm.bpe import DEFAULT_TOKENIZER, Vocabulary, decode, encode
from changelake.llm.texts import TextBatch
from changelake.llm.token_counts import LINE_PATTERN, count_tokens, fields, sections
from changelake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER))
VOCABULARY = Vocabulary.load()
TEXT_FRAGMENTS = [*" \n\t'aAstl1.é漢😀  ́", "'re", "'ll", "  ", "aaa", "<|endoftext|>"]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def actual_token_ids(texts: list[str]) -> list[list[int]]:
    ids, offsets = VOCABULARY.encode(TextBatch.of(pa.array(texts, pa.string())))
    return [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(texts):
    assert actual_token_ids(texts) == [reference_token_ids(text) for text in texts]


def test_encoding_matches_reference_across_unicode_planes():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert actual_token_ids([text]) == [reference_token_ids(text)]


def test_merge_ties_resolve_leftmost_in_large_and_small_batches():
    texts = [
        char * length
        for char in "abcdefghijklmnopqrstuvwxyz.-=0"
        for length in range(1, 40)
    ]
    assert (
        actual_token_ids(texts)
        == [actual_token_ids([text])[0] for text in texts]
        == [reference_token_ids(text) for text in texts]
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_cases_round_trip(spark, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 40_000,
        generate_text(1, 60_000),
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 2), None, None]
    result = decode(encode(documents(spark, texts, ids), packed=packed)).collect()
    assert len(result) == len(texts)
    for row in result:
        token_ids = (
            np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        )
        assert (token_ids, row.n_tokens, row.decoded) == (
            reference_token_ids(row.text),
            len(token_ids),
            row.text or "",
        )
        assert row.results == "theirs"


def test_decoding_invalid_sequences_matches_reference(spark):
    sequences = [[47249], [222, 47249, 222, 50256], [60000, 64], []]
    input_df = create_local_df(
        spark, enumerate([*sequences, None, [None, -1]]), "n long, token_ids array<int>"
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    assert rows(decode(input_df), "n", "decoded") == list(
        enumerate([*expected, "", ""])
    )


def test_invalid_utf8_is_replaced(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert decode(encode(invalid_df)).select("decoded").first()[0] == "a�b"


def test_non_byte_level_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_encoding_matches_reference_for_sample_documents(spark, shop_dir):
    encoded = [
        (doc_id, text, reference_token_ids(text))
        for doc_id, text in read_rows(shop_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert rows(queries.encoded_documents(spark, shop_dir)) == expected
    totals = (
        queries.sentence_token_counts(spark, shop_dir)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"), F.max("end"))
    )
    assert rows(totals) == [
        (doc_id, len(ids), len(text)) for doc_id, text, ids in encoded
    ]


def get_allocations(parts: list[str | None], rule: str) -> list[tuple]:
    boundaries = np.cumsum([0, *(len(part or "") for part in parts)])
    token_counts = np.zeros(len(parts))
    crossing_counts = np.zeros(len(parts))
    for start, end in REFERENCE_TOKENIZER.encode(
        "".join(part or "" for part in parts), add_special_tokens=False
    ).offsets:
        overlap = np.maximum(
            np.minimum(boundaries[1:], end) - np.maximum(boundaries[:-1], start), 0
        )
        crossing_counts += (overlap > 0) & (overlap < end - start)
        if rule == "proportional":
            token_counts += overlap / (end - start)
        else:
            token_counts[np.argmax(overlap if rule == "majority" else overlap > 0)] += 1
    return list(
        zip(
            boundaries,
            boundaries[1:],
            map(pytest.approx, token_counts),
            crossing_counts,
            strict=False,
        )
    )


@pytest.mark.parametrize("rule", ["first", "majority", "proportional"])
def test_field_token_counts_match_reference_offsets(spark, rule):
    texts = [text for text in EDGE_CASE_TEXTS if text]
    split_texts = [
        [text[:pos], text[pos : pos + 2], text[pos + 2 :]]
        for text in texts
        for pos in range(len(text))
    ]
    edge_cases = [
        ["in", "form", "ation"],
        ["th", None, "at"],
        ["th", None, "at"],
        [None] * 3,
        [generate_text(2, 20_000), "", "z"],
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, split_texts + edge_cases, "a string, b string, c string")
    )
    result = count_tokens(docs, fields("a", "b", "c"), rule).collect()
    assert len(result) == len(split_texts + edge_cases)
    for row in result:
        assert [tuple(section)[1:] for section in row.sections] == get_allocations(
            [row.a, row.b, row.c], rule
        )
        assert sum(section.n_tokens for section in row.sections) == pytest.approx(
            row.n_tokens
        )


def test_sentence_and_line_sections_cover_full_text(spark):
    docs = documents(spark, ["It is 3.5 m. Really?! Yes\n\nNo", None, ""])
    actual = rows(
        count_tokens(docs, sections("text")),
        "doc_id",
        "sections.end",
        "sections.n_tokens",
    )
    assert actual == [(0, [13, 22, 27, 29], [7, 2, 3, 1]), (1, [], []), (2, [], [])]
    assert rows(
        count_tokens(docs, sections("text", LINE_PATTERN, "line")), "sections.end"
    )[-1] == ([27, 29],)
