"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from changelake.llm.tasks import unique_column_name, to_valid_utf8, with_batch_columns
from changelake.llm.texts import TextBatch, WordBatch
from changelake.llm.vantage import find_neighbour_edges
from changelake.operators.components import connected_components
from changelake.operators.lookup import lookup_join, filter_by_keys
from changelake.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SEPARATORS = b" \t\n\v\f\r"
SHINGLES_PER_BATCH = 1 << 14
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, a long with the bits that are set in over half of the text's shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words, or all words of
    a shorter text, is joined with spaces and hashed with XXH64. Null texts and texts without words get zero.
    """

    def fingerprint_batch(column: pa.Array) -> tuple:
        return (_compute_fingerprints(TextBatch.of(column), shingle_words),)

    return with_batch_columns(
        docs, to_valid_utf8(text), fingerprint_batch, "fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, the minimum key in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, and connections are transitive. Texts without
    words all share fingerprint zero, and long texts are not truncated. Duplicate rows each get a result. Rows with a
    null key are clustered normally, but ``component_id`` is null only if all keys in the component are null. Other
    columns are ignored.

    Fingerprints are deduplicated before the search, so a large group of duplicates costs no more than one text.
    """
    texts = docs.select(key, text).toDF("key", "text")
    fingerprints = materialize(
        with_fingerprints(texts, "text", shingle_words).drop("text")
    )
    return lookup_join(
        fingerprints, _cluster_fingerprints(fingerprints, max_distance), "fingerprint"
    ).withColumnRenamed("key", key)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the minimum key, with all its columns.

    Null keys sort last. Ties on the key are broken by the hash of the text.
    """
    id_col = unique_column_name(docs, "identity")
    row_id = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("text"),
    )
    members = find_near_duplicates(
        docs.select(row_id, text).toDF(id_col, "text"),
        id_col,
        "text",
        shingle_words,
        max_distance,
    )
    keep_flags = members.groupBy(id_col).agg(
        bool_or(col(id_col) == col("component_id")).alias("stays"), count("*")
    )
    duplicates = materialize(
        keep_flags.toDF(id_col, "stays", "rows").filter("not stays or rows > 1")
    )

    docs_with_id = docs.withColumn(id_col, row_id)
    tied_ids = duplicates.filter("stays").select(id_col)
    deduplicated = filter_by_keys(docs_with_id, duplicates.select(id_col), "left_anti")
    if not tied_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            filter_by_keys(docs_with_id, tied_ids).dropDuplicates([id_col])
        )
    return deduplicated.drop(id_col)


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``component_id`` of each distinct fingerprint."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    members = connected_components(
        find_neighbour_edges(distinct.select("fingerprint"), max_distance)
    )
    members = materialize(
        distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    min_keys = members.groupBy("component").agg(F.min("key").alias("component_id"))
    component_ids = lookup_join(members, min_keys, "component").select(
        "fingerprint", "component_id"
    )
    components = distinct.join(component_ids, "fingerprint", "left")
    return components.select(
        "fingerprint", coalesce("component_id", "key").alias("component_id")
    )


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> np.ndarray:
    words = WordBatch.of(texts, SEPARATORS)
    rows, starts, ends = words.windows(shingle_words)
    data = words.data.tobytes()
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(rows), SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        spans = zip((starts[batch] + 1).tolist(), ends[batch].tolist(), strict=True)
        hashes = np.array(
            [xxh64_intdigest(data[start:end], SEED) for start, end in spans], "<u8"
        )
        # Building per-text byte histograms and converting them to bit counts is faster than counting bit by bit.
        low, high = rows[batch][0], rows[batch][-1] + 1
        bin_offsets = (rows[batch] - low) * 256
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts = np.bincount(bin_offsets + values, minlength=(high - low) * 256)
            bit_counts[low:high, byte_index] += counts.reshape(-1, 256) @ BYTE_TO_BITS
    majority = (
        2 * bit_counts.reshape(-1, 64)
        > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
