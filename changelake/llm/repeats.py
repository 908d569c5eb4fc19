"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

The corpus is too large for one suffix array, so it is sharded in a way that misses no duplicates. Each fixed-length
*window* is anchored at its minimizer (the substring with the lowest hash), so equal windows have equal anchors.
Consecutive windows with the same anchor form a *fragment*, and fragments are partitioned into shards by anchor.

Only fragment metadata is shuffled at first. A fragment equal to an earlier one is an exact duplicate, and a fragment
with a unique anchor contains no duplicates. The remaining fragments are fetched and trimmed of ends that cannot
match, and each shard's suffix array then identifies their duplicate windows.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    flatten,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from changelake.llm.induced_sort import BLOCK_ROWS, UNBOUNDED_LCP, build_suffix_array
from changelake.llm.spill import ScratchSpace, SpillingQueue
from changelake.llm.tasks import map_batches, get_shuffle_partitions, with_batch_columns
from changelake.llm.texts import (
    GOLDEN_RATIO_64,
    TextBatch,
    sliding_uint64,
    to_list_array,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
    to_struct_array,
)
from changelake.session import new_work_dir
from changelake.sources.files import Folder

WINDOW_BYTES = 100
QUEUE_BYTES = 24 << 20
BANDS = 4
WINDOWS_PER_BATCH = 1 << 14
POSITION_MASK = np.uint64((1 << 24) - 1)

# Anchors with more distinct fragments than the threshold are spread across shards to avoid skew. They are detected
# by sampling one in HOT_SAMPLE_STEP documents, and at most MAX_HOT_ANCHORS are broadcast. Which anchors are detected
# affects only load balance, never results.
HOT_ANCHOR_THRESHOLD = 2000
HOT_SAMPLE_STEP = 50
MAX_HOT_ANCHORS = 1 << 20

FRAGMENT_SCHEMA = "anchor long, digest long, key long, start int, size int, lead int"


def remove_duplicate_substrings(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_bytes: int = WINDOW_BYTES,
    queue_bytes: int = QUEUE_BYTES,
    hot_fragments: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every window of ``window_bytes`` bytes that also starts earlier in the same text or one with a lower ``key``.

    Returns one row per document: its integer ``key``, ``n_bytes``, ``removed`` (the maximal removed ``(start, end)``
    spans, in UTF-8 bytes) and the binary ``kept``, which may be cut mid-character. Windows never cross documents, may
    overlap, and are compared against the original input. Null texts are treated as empty, and long texts are not
    truncated. Rows with the same key are deduplicated to their maximum text, rows with a null key cannot be ordered
    and are dropped, and other columns are ignored.

    There is one shard per shuffle partition. Its queues and arrays spill to the shared directory once they exceed
    ``queue_bytes``. Fragments are considered equal if their anchors and digests (128 bits in total) match.
    """
    if window_bytes < 8:
        raise ValueError("a window must have at least 8 bytes")
    content = coalesce(col(text).cast("binary"), lit(b""))
    keyed_docs = docs.select(
        col(key).cast("long").alias("key"), content.alias("text")
    ).dropna(subset="key")
    unique_docs = keyed_docs.groupBy("key").agg(F.max("text").alias("text"))

    fragments = _extract_fragments(
        unique_docs,
        window_bytes,
        _find_hot_anchors(keyed_docs, window_bytes, hot_fragments),
    )
    with_candidates = unique_docs.join(
        _find_duplicate_candidates(fragments), "key", "left"
    )
    candidates = with_candidates.select(
        "key", "text", inline(F.filter("suspects", lambda x: x["anchor"].isNotNull()))
    )
    candidate_texts = candidates.withColumn(
        "text", substring("text", col("start") + 1, "size")
    )
    matches = _find_duplicate_spans(
        _shard_fragments(candidate_texts, window_bytes), window_bytes, queue_bytes
    )
    matches = matches.groupBy("key").agg(
        collect_list(struct("start", "size")).alias("found")
    )

    exact_duplicates = F.filter("suspects", lambda x: x["anchor"].isNull())
    exact_duplicates = transform(
        exact_duplicates, lambda x: x.dropFields("anchor", "lead")
    )
    duplicate_spans = flatten(array_compact(array(exact_duplicates, "found"))).alias(
        "repeats"
    )
    schema = "n_bytes long, removed array<struct<start long, end long>>, kept binary"
    deduplicated = with_batch_columns(
        with_candidates.join(matches, "key", "left"),
        struct("text", duplicate_spans),
        _remove_spans,
        schema,
    )
    return deduplicated.select(col("key").alias(key), "n_bytes", "removed", "kept")


def _find_hot_anchors(docs: DataFrame, window: int, hot_fragments: int) -> np.ndarray:
    """Find anchors that would skew a shard because they lie in boilerplate that appears in many distinct contexts."""
    sample = docs.filter(xxhash64("key") % HOT_SAMPLE_STEP == 0)
    fragments = _extract_fragments(sample, window, np.empty(0, np.int64)).dropna(
        subset="digest"
    )
    counts = fragments.groupBy("anchor").agg(count_distinct("digest").alias("n"))
    hot_anchors = (
        counts.filter(col("n") * HOT_SAMPLE_STEP > hot_fragments)
        .orderBy(desc("n"))
        .limit(MAX_HOT_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy()


def _extract_fragments(
    docs: DataFrame, window: int, hot_anchors: np.ndarray
) -> DataFrame:
    """Return metadata for every fragment; ``lead`` is the anchor's byte offset within the fragment.

    For a hot anchor, each window becomes its own fragment, anchored at a second hash of the whole window. Duplicates
    within a batch are resolved here: they get a null digest and a unique anchor, so even a huge group of duplicates
    shuffles only one row per batch to any anchor.
    """
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(hot_anchors)

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            batch = batch.sort_by("key")
            texts = TextBatch.of(batch["text"])
            starts, counts, anchors, anchor_offsets = _find_minimizer_runs(
                texts, window
            )
            is_hot = np.isin(anchors, hot_broadcast.value)
            n_fragments = np.where(is_hot, counts, 1)
            starts = concat_ranges(starts, n_fragments)
            sizes = np.repeat(np.where(is_hot, 1, counts), n_fragments) + window - 1
            digests = _hash_spans(texts, starts, sizes)
            anchors = np.repeat(anchors, n_fragments)
            is_hot = np.repeat(is_hot, n_fragments)
            anchors[is_hot] = _hash_spans(texts, starts[is_hot], sizes[is_hot], seed=1)

            _, first_indices, inverse = np.unique(
                digests, return_index=True, return_inverse=True
            )
            is_duplicate = (first_indices[inverse] != np.arange(len(inverse))) & (
                anchors[first_indices[inverse]] == anchors
            )
            rows = find_segment_indices(texts.offsets, starts)
            keys = batch["key"].to_numpy()[rows]
            starts = starts - texts.offsets[rows]
            anchors = np.where(is_duplicate, keys << 32 | starts, anchors)
            yield anchors, pa.array(
                digests, mask=is_duplicate
            ), keys, starts, sizes, np.repeat(anchor_offsets, n_fragments)

    return map_batches(docs, extract_metadata, FRAGMENT_SCHEMA)


def _anchor_bytes(window: int) -> int:
    return max(8, 1 << (window // 2).bit_length() - 1)


def _find_minimizer_runs(texts: TextBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return the start, window count, anchor and anchor offset of each run of windows that share a minimizer."""
    width = _anchor_bytes(window)
    uint64_view = sliding_uint64(texts.data)
    anchor_positions = np.zeros(len(texts.data), np.int32)
    for start in range(0, len(texts.data) - window + 1, WINDOWS_PER_BATCH):
        hashes = (
            uint64_view[
                start : min(start + WINDOWS_PER_BATCH + window, len(uint64_view)) - 8
            ]
            * GOLDEN_RATIO_64
        )
        covered = 8
        while covered < width:
            hashes = (hashes[:-covered] ^ hashes[covered:] >> 29) * GOLDEN_RATIO_64
            covered = 2 * covered
        rolling_min = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, window - width + 1 - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        anchor_positions[start : start + len(rolling_min)] = (
            rolling_min & POSITION_MASK
        ) + start

    is_boundary = np.zeros(len(anchor_positions) + 1, bool)
    is_boundary[1:-1] = anchor_positions[1:] != anchor_positions[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    counts = (
        np.minimum(
            boundaries[1:],
            texts.offsets[find_segment_indices(texts.offsets, starts) + 1] - window + 1,
        )
        - starts
    )
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    anchors = np.zeros(len(starts), np.uint64)
    for offset in range(0, width, 8):
        anchors = (
            anchors ^ anchors >> 29 ^ uint64_view[anchor_positions[starts] + offset]
        ) * GOLDEN_RATIO_64
    return starts, counts, anchors.view(np.int64), anchor_positions[starts] - starts


def _hash_spans(
    texts: TextBatch, starts: np.ndarray, sizes: np.ndarray, seed: int = 0
) -> np.ndarray:
    data = texts.data.tobytes()
    spans = zip(memoryview(starts), memoryview(starts + sizes), strict=True)
    return np.fromiter(
        (xxh3_64_intdigest(data[start:end], seed) for start, end in spans), np.uint64
    ).view(np.int64)


def _find_duplicate_candidates(fragments: DataFrame) -> DataFrame:
    """Collect each document's candidate fragments (with their anchor) and exact duplicates (with a null anchor)."""
    by_anchor = Window.partitionBy("anchor").orderBy("digest", "key", "start")
    full_frame = by_anchor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = isnull("digest") | lag("digest").over(by_anchor).eqNullSafe(
        col("digest")
    )
    has_multiple_digests = F.min("digest").over(full_frame) != F.max("digest").over(
        full_frame
    )
    candidates = fragments.withColumns(
        {"copy": is_duplicate, "contested": has_multiple_digests}
    ).filter("copy or contested")
    candidate = struct(
        "start", "size", "lead", when(~col("copy"), col("anchor")).alias("anchor")
    )
    return candidates.groupBy("key").agg(collect_list(candidate).alias("suspects"))


def _shard_fragments(fragments: DataFrame, window: int) -> DataFrame:
    """Partition fragments by anchor, trim leading and trailing windows that cannot match, and sort in corpus order.

    Windows whose anchor offsets fall in the same band share a core substring around the anchor. If no other fragment
    has that core, none of those windows is a duplicate.
    """
    partitioned = fragments.repartition(
        get_shuffle_partitions(fragments.sparkSession), "anchor"
    )
    max_offset = col("lead")
    min_offset = col("lead") - col("size") + window
    anchor_offsets = range(window - _anchor_bytes(window) + 1)
    bands = []
    for band in np.array_split(anchor_offsets, min(BANDS, len(anchor_offsets))):
        low, high = int(band[0]), int(band[-1])
        overlaps_band = (max_offset >= low) & (min_offset <= high)
        core_hash = when(
            overlaps_band,
            xxhash64(substring("text", max_offset - low + 1, window - high + low)),
        )
        bands.append(
            when(
                count(core_hash).over(Window.partitionBy("anchor", core_hash)) > 1,
                lit([low, high]),
            )
        )
    matched = partitioned.withColumn(
        "live", flatten(array_compact(array(*bands)))
    ).filter(F.size("live") > 0)
    first_offset = least(array_max("live"), max_offset)
    last_offset = greatest(array_min("live"), min_offset)
    text = substring(
        "text", max_offset - first_offset + 1, first_offset - last_offset + window
    )
    trimmed = matched.select(
        "key",
        (col("start") + max_offset - first_offset).alias("start"),
        text.alias("text"),
    )
    return trimmed.sortWithinPartitions("key", "start")


def _find_duplicate_spans(
    shards: DataFrame, window: int, queue_bytes: int
) -> DataFrame:
    """Return the key, start and size of each span whose windows also occur earlier in some fragment."""
    spark = shards.sparkSession
    spill_dir = Folder(spark, new_work_dir(spark)).path

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        with ScratchSpace(spill_dir, queue_bytes) as scratch, ExitStack() as stack:
            metadata = SpillingQueue(scratch, 3, BLOCK_ROWS)
            text = scratch.array(_concat_fragments(batches, metadata), np.uint8, stack)
            offsets, keys, starts = (
                scratch.array(metadata.drain(), np.int64, stack).reshape(-1, 3).T
            )
            offsets = scratch.array(
                [*np.array_split(offsets, len(keys) // BLOCK_ROWS + 1), len(text)],
                np.int64,
                stack,
            )
            for positions in _find_duplicate_windows(text, offsets, window, scratch):
                boundaries = np.flatnonzero(
                    np.diff(positions, prepend=-2, append=-2) != 1
                )
                run_starts = positions[boundaries[:-1]]
                fragment_ids = find_segment_indices(offsets, run_starts)
                yield keys[fragment_ids], starts[fragment_ids] + run_starts - offsets[
                    fragment_ids
                ], np.diff(boundaries) + window - 1

    return map_batches(shards, search_shard, "key long, start int, size int")


def _concat_fragments(
    batches: Iterator[pa.RecordBatch], metadata: SpillingQueue
) -> Iterator[np.ndarray]:
    """Yield the concatenated fragment bytes, pushing each fragment's shard offset, key and start to ``metadata``."""
    size = 0
    for batch in batches:
        texts = TextBatch.of(batch["text"])
        metadata.push(
            np.column_stack([size + texts.offsets[:-1], batch["key"], batch["start"]])
        )
        size += len(texts.data)
        yield texts.data


def _find_duplicate_windows(
    text: np.ndarray, offsets: np.ndarray, window: int, scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Return the shard positions of windows that duplicate an earlier window, in ascending order.

    Windows that cross a fragment boundary are ignored. Equal windows are adjacent in the suffix array, and fragments
    are in corpus order.
    """
    duplicates = SpillingQueue(scratch, 1, BLOCK_ROWS)
    earliest = [UNBOUNDED_LCP]
    for positions, lcp in build_suffix_array(text, scratch):
        is_group_start = np.append(True, lcp < window)
        non_singletons = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], False))
        )
        positions = np.append(earliest[-1], positions)[non_singletons]
        is_group_start = is_group_start[non_singletons]
        ends = offsets.take(offsets.searchsorted(positions, "right"), mode="clip")
        positions[positions + window > ends] = UNBOUNDED_LCP
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        is_duplicate = (positions > earliest[np.cumsum(is_group_start) - 1]) & (
            positions != UNBOUNDED_LCP
        )
        duplicates.push(np.sort(positions[is_duplicate])[:, None])
    return (block[:, 0] for block in duplicates.drain())


def _remove_spans(column: pa.StructArray) -> tuple:
    """Merge each text's overlapping or adjacent duplicate spans and remove them."""
    contents, span_lists = column.flatten()
    texts = TextBatch.of(contents)
    rows = np.repeat(np.arange(len(texts)), span_lists.value_lengths().to_numpy())
    spans = span_lists.flatten()
    starts = texts.offsets[rows] + spans.field("start").to_numpy()
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + spans.field("size").to_numpy())[order]
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_bytes = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    deduplicated = TextBatch(
        texts.data[keep_mask], sizes_to_offsets(texts.sizes - removed_bytes)
    ).to_arrow(pa.large_binary())
    merged_spans = to_struct_array(
        start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
    )
    return texts.sizes, to_list_array(merged_spans, rows, len(texts)), deduplicated
