"""Detect benchmark contamination in a corpus by n-gram overlap, so that a model is not trained on its evaluation data."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from changelake.llm.tasks import unique_column_name, to_valid_utf8, with_batch_columns
from changelake.llm.texts import (
    TextBatch,
    WordBatch,
    to_list_array,
    find_segment_indices,
    concat_ranges,
)
from changelake.llm.wu_manber import PatternSet
from changelake.operators.lookup import lookup_join
from changelake.session import materialize

NGRAM_SIZE = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are part of a match.
WORDS_PER_HIT = 20
BENCHMARK_SHARD_BYTES = 4 << 20
SEPARATORS = [byte for byte in range(128) if not chr(byte).isalnum()]
HIT_COLUMN_TYPES = {"hit_words": "array<int>", "item_ids": "array<string>"}


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    ngram_size: int = NGRAM_SIZE,
    words_per_hit: int = WORDS_PER_HIT,
    benchmark_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Search each document for all n-grams in ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. Adds or replaces these columns:

    - ``n_words``, ``hit_words`` and ``n_hit``: the word count, and the positions and count of matched words;
    - ``item_ids``: the IDs of items with a matching n-gram, as sorted distinct strings;
    - ``contaminated``: whether at least one in ``words_per_hit`` words is matched.

    Null and empty texts have no words and are never flagged, and an empty benchmark flags nothing. Items with a null
    ID still match but are omitted from ``item_ids``. Rows are searched independently and without truncation.

    A benchmark of up to ``benchmark_bytes`` is broadcast, and the corpus is scanned once without a shuffle. A larger
    one is hash-partitioned into shards of about that size, each requiring a separate scan.
    """
    items_df = benchmark_df.select(
        to_valid_utf8("item_id").alias("item_id"), to_valid_utf8("text").alias("text")
    ).dropna(subset="text")
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_shards = total_bytes // benchmark_bytes + 1
    shards = [
        items_df.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    ]

    hits_df = _find_ngram_hits(docs_df, to_valid_utf8(text_col), shards[0], ngram_size)
    if num_shards > 1:
        hits_df = _merge_shard_hits(hits_df, docs_df, text_col, shards[1:], ngram_size)
    n_hit = size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (n_hit * words_per_hit >= col("n_words"))
    return hits_df.withColumns(
        {
            "item_ids": sort_array("item_ids"),
            "n_hit": n_hit,
            "contaminated": is_contaminated,
        }
    )


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index of distinct n-grams. For n-gram ``w``, ``items[firsts[w]:firsts[w + 1]]`` indexes into ``item_ids``."""

    patterns: PatternSet
    firsts: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, ngram_size: int) -> Self:
        words = WordBatch.of(
            TextBatch.of(benchmark["text"].combine_chunks()), SEPARATORS
        )
        rows, starts, ends = words.windows(ngram_size)
        data = words.data.tobytes()
        ngram_bytes = (
            data[start : end + 1] for start, end in zip(starts, ends, strict=True)
        )
        ngrams, ngram_ids = TextBatch.of(
            pa.array(ngram_bytes, pa.large_binary())
        ).distinct()
        encoded_ids = benchmark["item_id"].combine_chunks().dictionary_encode()
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()[rows]
        ngram_ids, item_indices = _distinct_pairs(
            ngram_ids[item_indices >= 0], item_indices[item_indices >= 0]
        )
        return cls(
            PatternSet(ngrams),
            np.searchsorted(ngram_ids, np.arange(len(ngrams) + 1)),
            item_indices,
            encoded_ids.dictionary,
        )

    def search(self, texts: TextBatch) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = WordBatch.of(texts, SEPARATORS)
        is_hit = np.zeros(words.firsts[-1], bool)
        row_item_pairs = [np.empty((2, 0), np.int64)]
        for positions, ngram_ids in self.patterns.occurrences(words.data):
            starts, ends = np.searchsorted(
                words.gaps, [positions, positions + self.patterns.sizes[ngram_ids] - 1]
            )
            rows = find_segment_indices(words.firsts, starts)
            within_doc = ends <= words.firsts[rows + 1]
            is_hit[concat_ranges(starts[within_doc], (ends - starts)[within_doc])] = (
                True
            )
            rows, ngram_ids = _distinct_pairs(rows[within_doc], ngram_ids[within_doc])
            counts = self.firsts[ngram_ids + 1] - self.firsts[ngram_ids]
            row_item_pairs.append(
                _distinct_pairs(
                    np.repeat(rows, counts),
                    self.items[concat_ranges(self.firsts[ngram_ids], counts)],
                )
            )

        hits = np.flatnonzero(is_hit)
        hit_rows = find_segment_indices(words.firsts, hits)
        item_rows, item_indices = _distinct_pairs(*np.hstack(row_item_pairs))
        return (
            np.diff(words.firsts),
            to_list_array(hits - words.firsts[hit_rows], hit_rows, len(texts)),
            to_list_array(self.item_ids.take(item_indices), item_rows, len(texts)),
        )


def _find_ngram_hits(
    docs_df: DataFrame, text: Column, items_df: DataFrame, ngram_size: int
) -> DataFrame:
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
        _NgramIndex.of(items_df.distinct().toArrow(), ngram_size)
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"n_words": "long", **HIT_COLUMN_TYPES}.items()
    )
    return with_batch_columns(
        docs_df,
        text,
        lambda column: broadcast_index.value.search(TextBatch.of(column)),
        schema,
    )


def _merge_shard_hits(
    hits_df: DataFrame,
    docs_df: DataFrame,
    text_col: str,
    shards: list[DataFrame],
    ngram_size: int,
) -> DataFrame:
    """Merge in the remaining shards' hits, materialized by text digest so only one shard is in memory at a time."""
    digest_col = unique_column_name(hits_df, "digest")
    extra_hits_col = unique_column_name(hits_df, "more")
    texts_df = docs_df.select(to_valid_utf8(text_col).alias("text"))
    shard_results = []
    for shard_df in shards:
        shard_hits_df = _find_ngram_hits(
            texts_df, col("text"), shard_df, ngram_size
        ).filter(size("hit_words") > 0)
        shard_results.append(
            materialize(
                shard_hits_df.select(
                    sha2("text", 256).alias(digest_col), *HIT_COLUMN_TYPES
                ).distinct()
            )
        )
    collected_hits = struct(
        *(flatten(collect_list(name)).alias(name) for name in HIT_COLUMN_TYPES)
    )
    extra_hits_df = (
        reduce(DataFrame.union, shard_results)
        .groupBy(digest_col)
        .agg(collected_hits.alias(extra_hits_col))
    )
    joined_df = lookup_join(
        hits_df.withColumn(digest_col, sha2(to_valid_utf8(text_col), 256)),
        extra_hits_df,
        digest_col,
        "left",
    )
    merged_cols = {
        name: coalesce(sort_array(array_union(name, col(extra_hits_col)[name])), name)
        for name in HIT_COLUMN_TYPES
    }
    return joined_df.withColumns(merged_cols).drop(digest_col, extra_hits_col)


def _distinct_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct ``(major, minor)`` pairs as an array of shape ``(2, n)``."""
    return np.stack(np.divmod(np.unique(major.astype(np.int64) << 32 | minor), 1 << 32))
