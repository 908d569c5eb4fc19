"""Token counts per field or section, computed from a single encoding of the whole document.

Tokens can span section boundaries, so encoding each section separately would not match the tokens a model sees.
Instead, the whole text is encoded and the tokens' character spans are joined to the section spans.
"""

from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, regexp_extract_all, struct, transform

from changelake.llm.bpe import Vocabulary
from changelake.llm.tasks import to_valid_utf8, with_batch_columns
from changelake.llm.texts import (
    TextBatch,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
)

AllocationRule = Literal["first", "majority", "proportional"]

SENTENCE_PATTERN = r"(?=[\s\S])[^.!?\n]*+(?:[.!?]++(?=\S)[^.!?\n]*+)*+[.!?]*+\s*+"
LINE_PATTERN = r"[^\n]*+\n++|[^\n]++"
SECTION_SCHEMA = (
    "struct<name string, start long, end long, n_tokens double, n_crossing long>"
)


def fields(*columns: str) -> Column:
    """Build ``parts`` for ``count_tokens`` from columns that form the document when joined without a separator."""
    return array(
        *(_make_part_struct(lit(column), to_valid_utf8(column)) for column in columns)
    )


def sections(
    text: str, pattern: str = SENTENCE_PATTERN, name: str = "sentence"
) -> Column:
    """Build ``parts`` for ``count_tokens`` from the matches of a regex.

    The matches must cover the whole text, as those of ``LINE_PATTERN`` do.
    """
    return transform(
        regexp_extract_all(to_valid_utf8(text), lit(pattern), 0),
        lambda match: _make_part_struct(lit(name), match),
    )


def count_tokens(
    docs: DataFrame,
    parts: Column,
    rule: AllocationRule = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Add ``n_tokens`` and a ``sections`` array with each part's name, character span and allocated token count.

    ``parts`` is an array of ``(name, text)`` whose texts concatenate to the document. A token that overlaps several
    parts counts towards the ``n_crossing`` of each, and is allocated according to ``rule``:

    - ``first``: to the part in which it starts;
    - ``majority``: to the part with most of its characters, with ties going to the earliest;
    - ``proportional``: to each part in proportion to the character overlap.

    The allocated counts always sum to ``n_tokens``. A null part is treated as empty, and a null or empty ``parts``
    array yields no sections and no tokens. Texts are never truncated. Rows are processed independently, and existing
    columns are preserved unless they share a name with an output column.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"rule must be one of {', '.join(get_args(AllocationRule))}")
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer))

    def count_batch_tokens(column: pa.ListArray) -> tuple:
        names, contents = column.flatten().flatten()
        part_texts = TextBatch.of(contents)
        part_offsets = sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        token_ids, token_offsets = vocabulary.value.encode(
            TextBatch(part_texts.data, part_texts.offsets[part_offsets])
        )
        bounds = part_texts.in_characters(part_texts.offsets)
        counts, crossing = _allocate_tokens(
            *_character_spans(vocabulary.value, token_ids), bounds, rule
        )
        doc_start = np.repeat(bounds[part_offsets[:-1]], np.diff(part_offsets))
        section_structs = to_struct_array(
            name=names,
            start=bounds[:-1] - doc_start,
            end=bounds[1:] - doc_start,
            n_tokens=counts,
            n_crossing=crossing,
        )
        return np.diff(token_offsets), pa.LargeListArray.from_arrays(
            part_offsets, section_structs
        )

    return with_batch_columns(
        docs,
        parts,
        count_batch_tokens,
        f"n_tokens long, sections array<{SECTION_SCHEMA}>",
    )


def _make_part_struct(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def _character_spans(
    vocabulary: Vocabulary, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end character offsets. A character split across tokens belongs to each of them."""
    spellings = TextBatch.of(vocabulary.spellings)
    chars_started = np.diff(spellings.in_characters(spellings.offsets))
    starts_mid_char = (
        spellings.data.take(spellings.offsets[:-1], mode="clip") & 0xC0 == 0x80
    )
    ends = np.cumsum(chars_started[token_ids])
    return ends - (chars_started + starts_mid_char)[token_ids], ends


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each part's allocated token count and its number of boundary-crossing tokens.

    Tokens and parts are both sorted, so the interval join reduces to a merge.
    """
    started_before = np.searchsorted(starts, bounds)
    ended_by = np.searchsorted(ends, bounds, "right")
    n_contained = np.maximum(ended_by[1:] - started_before[:-1], 0)

    crossing_tokens = np.unique(concat_ranges(ended_by, started_before - ended_by))
    first_part = np.searchsorted(bounds, starts[crossing_tokens], "right") - 1
    parts_per_token = np.searchsorted(bounds, ends[crossing_tokens]) - first_part
    token_idx = np.repeat(crossing_tokens, parts_per_token)
    part_idx = concat_ranges(first_part, parts_per_token)
    overlap = np.minimum(ends[token_idx], bounds[part_idx + 1]) - np.maximum(
        starts[token_idx], bounds[part_idx]
    )

    if rule == "proportional":
        allocated = np.bincount(
            part_idx, overlap / (ends[token_idx] - starts[token_idx]), len(n_contained)
        )
    elif rule == "majority":
        max_overlap_idx = np.lexsort((part_idx, -overlap, token_idx))[
            sizes_to_offsets(parts_per_token)[:-1]
        ]
        allocated = np.bincount(part_idx[max_overlap_idx], minlength=len(n_contained))
    else:
        allocated = np.bincount(first_part, minlength=len(n_contained))
    return (n_contained + allocated).astype(float), np.bincount(
        part_idx[overlap > 0], minlength=len(n_contained)
    )
