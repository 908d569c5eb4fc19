"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changelake.llm.merge_tree import EMPTY, MergeTable, pair_key
from changelake.llm.tasks import to_valid_utf8, with_batch_columns
from changelake.llm.texts import (
    SPACE_BYTE,
    MARK,
    OTHER,
    SPACE,
    TextBatch,
    sliding_uint64,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# English contraction suffixes that byte-level tokenizers split into separate pre-tokens.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
PACKED_ID_DTYPE = np.dtype("<u4")


def encode(
    docs_df: DataFrame,
    tokenizer: str | None = None,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, as an array or, if ``packed``, a binary of little-endian 32-bit integers.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file and defaults to the one in ``$TOKENIZER_DIR``. Special
    tokens are recognized in the text but never added. Null and empty texts produce no tokens, and no text is
    truncated. Identical pairs are merged leftmost first. Rows are encoded independently. Existing columns are
    preserved unless they share a name with an output column.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer)
    )

    def encode_batch(column: pa.Array) -> tuple:
        ids, offsets = broadcast_vocab.value.encode(TextBatch.of(column))
        return np.diff(offsets), (
            _pack_token_ids(ids, offsets)
            if packed
            else pa.LargeListArray.from_arrays(offsets, ids)
        )

    ids_type = "binary" if packed else "array<int>"
    return with_batch_columns(
        docs_df,
        to_valid_utf8(text_col),
        encode_batch,
        f"n_tokens long, token_ids {ids_type}",
    )


def decode(
    df: DataFrame, tokenizer: str | None = None, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from token IDs in either array or packed format.

    Special tokens are kept in the output, null and unknown IDs are skipped, invalid UTF-8 is replaced with U+FFFD,
    and null input decodes to an empty string.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer))

    def decode_batch(column: pa.Array) -> tuple:
        if pa.types.is_list(column.type):
            ids = column.flatten().fill_null(EMPTY).to_numpy()
            offsets = sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        else:
            raw = TextBatch.of(column)
            ids = raw.data.view(PACKED_ID_DTYPE)
            offsets = raw.offsets // PACKED_ID_DTYPE.itemsize
        return (broadcast_vocab.value.decode(ids, offsets),)

    return with_batch_columns(df, col(token_ids_col), decode_batch, "decoded string")


def encode_and_decode(
    docs_df: DataFrame, tokenizer: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Encode to packed IDs and decode them again, using one Python worker per task instead of two."""
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer)
    )

    def round_trip_batch(column: pa.Array) -> tuple:
        ids, offsets = broadcast_vocab.value.encode(TextBatch.of(column))
        return (
            np.diff(offsets),
            _pack_token_ids(ids, offsets),
            broadcast_vocab.value.decode(ids, offsets),
        )

    return with_batch_columns(
        docs_df,
        to_valid_utf8(text_col),
        round_trip_batch,
        "n_tokens long, token_ids binary, decoded string",
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. Its memory footprint depends on the tokenizer file, not on the corpus."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        return cls(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
            np.array([token_to_id[char] for char in alphabet]),
            MergeTable(
                pd.Index(
                    [
                        pair_key(token_to_id[left], token_to_id[right])
                        for left, right in merge_pairs
                    ],
                    dtype=np.int64,
                ),
                np.array(
                    [token_to_id[left + right] for left, right in merge_pairs], np.int64
                ),
            ),
            special_ids,
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Pre-tokens are deduplicated per batch before merging."""
        boundaries = _find_pretoken_boundaries(texts, self._special_spans(texts))
        pretokens, inverse = TextBatch(texts.data, boundaries).distinct()
        ids, starts, counts = self._merged(pretokens)
        counts = counts[inverse]
        return (
            ids[concat_ranges(starts[inverse], counts)],
            sizes_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = TextBatch.of(
            self.spellings.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
            )
        )
        raw = TextBatch(tokens.data, tokens.offsets[offsets]).to_arrow(
            pa.large_binary()
        )
        try:
            return raw.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [value.decode(errors="replace") for value in raw.to_pylist()]
            )

    def _special_spans(self, texts: TextBatch) -> np.ndarray:
        """Return the start and end offsets of each special token in the texts."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        data, spans = memoryview(texts.data), []
        if self.special_ids and pattern.search(data):
            for start, end in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merged(
        self, pretokens: TextBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply BPE merges and return a flat ID array with each pre-token's start offset and token count."""
        special_indices = pc.index_in(
            pretokens.to_arrow(pa.large_binary()),
            pa.array(list(self.special_ids), pa.large_binary()),
        )
        starts = special_indices.fill_null(EMPTY).to_numpy().astype(np.int64)
        counts = np.ones(len(pretokens), np.int64)
        id_chunks = [np.array(list(self.special_ids.values()), np.int64)]
        sizes = pretokens.sizes
        tree_heights = np.where(starts == EMPTY, np.frexp(sizes)[1], 0)
        for height in np.unique(tree_heights[tree_heights > 0]).tolist():
            rows = np.flatnonzero(tree_heights == height)
            slots = np.full((len(rows), 1 << height), EMPTY)
            is_filled = np.arange(1 << height) < sizes[rows, None]
            slots[is_filled] = self.byte_ids[
                pretokens.data[concat_ranges(pretokens.offsets[rows], sizes[rows])]
            ]
            slots = self.merges.apply(slots)
            counts[rows] = np.count_nonzero(slots != EMPTY, axis=1)
            starts[rows] = (
                sum(map(len, id_chunks)) + sizes_to_offsets(counts[rows])[:-1]
            )
            id_chunks.append(slots[slots != EMPTY])
        return np.concatenate(id_chunks).astype(np.int32), starts, counts


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return TextBatch(
        ids.astype(PACKED_ID_DTYPE).view(np.uint8), offsets * PACKED_ID_DTYPE.itemsize
    ).to_arrow(pa.large_binary())


def _find_pretoken_boundaries(
    texts: TextBatch, special_spans: np.ndarray
) -> np.ndarray:
    """Return each pre-token's start offset, plus the final end offset. Merges never cross these boundaries.

    A pre-token is a special token, a contraction, a run of one character class (letters, numbers or other symbols)
    with an optional leading space, or a whitespace run, minus its last character if more text follows.
    """
    data, classes = texts.data, texts.classes()
    classes[classes == MARK] = OTHER
    hard_boundaries = np.union1d(texts.offsets, special_spans)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[hard_boundaries] = False

    last_space = np.flatnonzero(is_boundary[1:] & (classes == SPACE))
    is_boundary[last_space + 1] = data[last_space] != SPACE_BYTE
    while len(continuation_indices := np.flatnonzero(data[last_space] & 0xC0 == 0x80)):
        last_space[continuation_indices] -= 1
    is_boundary[last_space] = is_boundary[hard_boundaries] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    bytes_left = (
        hard_boundaries[find_segment_indices(hard_boundaries, apostrophes) + 1]
        - apostrophes
    )
    lookahead = sliding_uint64(data)[apostrophes]
    for suffix in CONTRACTIONS:
        matches = apostrophes[
            (lookahead % (1 << 8 * len(suffix)) == int.from_bytes(suffix, "little"))
            & (bytes_left >= len(suffix))
        ]
        is_boundary[matches + 1], is_boundary[matches + len(suffix)] = False, True

    starts, ends = special_spans.T
    is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
    return np.flatnonzero(is_boundary)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping of tokenizer files: visible bytes map to themselves, the rest to U+0100 onward."""
    substitutes = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != SPACE_BYTE
            else next(substitutes)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
