"""Suffix and LCP array construction by external-memory induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is greater than the next one, and otherwise *S-type*; an S-type suffix that follows an
L-type suffix is *LMS* (leftmost S-type). Given the sorted LMS suffixes, an ascending pass induces the order of the
L-type suffixes, and a descending pass that of the S-type suffixes. The LMS suffixes are sorted by recursing on a
reduced text with one symbol per LMS substring, which runs from one LMS position to the next.

Each pass uses a priority queue that spills to disk instead of an array of all suffixes. Queue entries also carry the
length of the longest common prefix (LCP) with their predecessor, induced along with the order (Fischer, 2011).
All other data is streamed in blocks or stored in file-backed arrays.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow.compute as pc

from changelake.llm.spill import ScratchSpace, SpillingQueue, sort_tuples
from changelake.llm.texts import TextBatch, sizes_to_offsets, concat_ranges

BLOCK_ROWS = 1 << 15
# Bytes per input symbol needed to materialize the LMS substrings in memory.
NAMING_BYTES_PER_SYMBOL = 6
# Queue key layout, from high to low bits: first symbol, seed flag (unset for induced suffixes), sequence number.
SYMBOL_SHIFT = 32
SEED_FLAG = 1 << 31
UNBOUNDED_LCP = SEED_FLAG - 1

# Blocks of suffixes, as their positions and the LCP length of each suffix with its predecessor.
type Suffixes = Iterator[tuple[np.ndarray, np.ndarray]]


def build_suffix_array(text: np.ndarray, scratch: ScratchSpace) -> Suffixes:
    """Yield all suffixes in descending order. ``text`` must have fewer than 2^31 symbols, all non-negative."""
    if len(text) >= UNBOUNDED_LCP:
        raise ValueError("a shard must be shorter than 2 GiB")
    if not len(text):
        return
    with ExitStack() as stack:
        lms_positions = scratch.array(_find_lms_positions(text), np.int32, stack)
        reduced_text = scratch.array(
            (
                _rank_lms_substrings(text, lms_positions, scratch)
                if len(lms_positions)
                else ()
            ),
            np.int32,
            stack,
        )
        sorted_lms = _expand_reduced_suffixes(
            text, lms_positions, build_suffix_array(reduced_text, scratch)
        )
        for positions, lcp, _ in _induced_sort(text, sorted_lms, scratch):
            yield positions, lcp


def _find_lms_positions(text: np.ndarray) -> Iterator[np.ndarray]:
    """Yield blocks of LMS positions, where the symbol value has just decreased and its next change is an increase."""
    run_starts = np.zeros(1, np.int64)
    is_increase = np.ones(1, bool)
    for start in range(0, len(text), BLOCK_ROWS):
        deltas = np.diff(text[start : start + BLOCK_ROWS + 1].astype(np.int64))
        changes = np.flatnonzero(deltas)
        run_starts = np.append(run_starts[-1], changes + start + 1)
        is_increase = np.append(is_increase[-1], deltas[changes] > 0)
        yield run_starts[:-1][is_increase[1:] & ~is_increase[:-1]]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, scratch: ScratchSpace
) -> Iterable[np.ndarray]:
    """Build the reduced text from the rank of each LMS substring, which includes the next LMS position."""
    if NAMING_BYTES_PER_SYMBOL * len(text) <= scratch.memory:
        return [_rank_lms_in_memory(text, lms_positions)]
    return _rank_lms_by_induction(text, lms_positions, scratch)


def _rank_lms_in_memory(text: np.ndarray, lms_positions: np.ndarray) -> np.ndarray:
    """Rank LMS substrings with a string sort, inverting the order because a prefix must rank above its extensions."""
    inverted = (UNBOUNDED_LCP - np.append(text, np.int32(-1)).astype(np.uint32)).astype(
        ">u4"
    )
    lengths = np.diff(lms_positions, append=len(text)) + 1
    substrings = TextBatch(
        inverted[concat_ranges(lms_positions, lengths)].view(np.uint8),
        sizes_to_offsets(lengths * inverted.itemsize),
    )
    distinct, inverse = substrings.distinct()
    return len(distinct) - pc.rank(distinct.to_arrow()).to_numpy()[inverse]


def _rank_lms_by_induction(
    text: np.ndarray, lms_positions: np.ndarray, scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Rank LMS substrings by induced sorting from unsorted LMS positions, using the LCPs to detect duplicates."""
    blocks = (
        lms_positions[start : start + BLOCK_ROWS]
        for start in range(0, len(lms_positions), BLOCK_ROWS)
    )
    sorted_blocks = _induced_sort(
        text, ((block, np.ones(len(block), np.int64)) for block in blocks), scratch
    )
    marked = (
        (pos, lcp, is_s_type & (pos > 0) & (text[pos - 1] > text[pos]))
        for pos, lcp, is_s_type in sorted_blocks
    )
    rank_queue, distinct_count, last_length = (
        SpillingQueue(scratch, 2, BLOCK_ROWS),
        0,
        0,
    )
    for positions, lcp in _select_marked_suffixes(marked):
        lms_indices = lms_positions.searchsorted(positions.astype(lms_positions.dtype))
        ends = np.where(
            lms_indices + 1 < len(lms_positions),
            lms_positions.take(lms_indices + 1, mode="clip"),
            len(text),
        )
        lengths = ends - positions + 1
        descending_ranks = distinct_count + np.cumsum(
            (lcp < lengths) | (lengths != np.append(last_length, lengths[:-1]))
        )
        rank_queue.push(sort_tuples([np.column_stack([lms_indices, descending_ranks])]))
        distinct_count, last_length = descending_ranks[-1], lengths[-1]
    return (distinct_count - block[:, 1] for block in rank_queue.drain())


def _expand_reduced_suffixes(
    text: np.ndarray, lms_positions: np.ndarray, reduced_suffixes: Suffixes
) -> Suffixes:
    """Map reduced-text suffixes back to LMS suffixes, extending each LCP into the first differing LMS substring."""
    previous = len(text)
    for lms_indices, reduced_lcp in reduced_suffixes:
        positions = lms_positions[lms_indices].astype(np.int64)
        known_lcp = lms_positions[lms_indices + reduced_lcp] - positions
        yield positions, _extend_lcp(
            text, positions, np.append(previous, positions[:-1]), known_lcp
        )
        previous = positions[-1]


def _induced_sort(
    text: np.ndarray, lms_suffixes: Suffixes, scratch: ScratchSpace
) -> Iterator[tuple]:
    """Induce all suffixes, each with an S-type flag, from the LMS suffixes. Both are in descending order."""
    l_type_suffixes = _select_marked_suffixes(
        _coalesce_blocks(_run_induction_pass(text, lms_suffixes, 1, scratch))
    )
    return _coalesce_blocks(_run_induction_pass(text, l_type_suffixes, -1, scratch))


def _run_induction_pass(
    text: np.ndarray, seeds: Suffixes, direction: int, scratch: ScratchSpace
) -> Iterator[tuple]:
    """Scan suffixes in ascending (1) or descending (-1) order, enqueuing left neighbours that sort later in the scan.

    ``seeds`` must be in the opposite order. Yields positions, LCP lengths and whether each suffix was induced.
    Each step pops as many entries as possible before one that they induce would reach the head of the queue.
    """
    alphabet_size = int(text.max()) + 1
    batch_size = min(
        BLOCK_ROWS, 256 + 2 * math.isqrt(len(text)) + len(text) // alphabet_size
    )
    queue = _seed_queue(text, seeds, direction, SpillingQueue(scratch, 3, batch_size))
    lcp_tracker = _LcpMinTracker(alphabet_size)
    if direction > 0:
        queue.push(np.array([[int(text[-1]) << SYMBOL_SHIFT, len(text) - 1, 0]]))
    seq_num = 1
    last_symbol = UNBOUNDED_LCP
    last_position = 0
    last_induced = False

    while len(head := queue.peek()[: 512 + 4 * batch_size]):
        keys, positions, lcp = head.T
        induced_keys = text.take(positions - 1).astype(np.int64) * (
            direction << SYMBOL_SHIFT
        )
        induced_keys += np.arange(seq_num, seq_num + len(head))
        should_enqueue = (induced_keys > keys) & (positions > 0)
        out_of_order = (
            np.minimum.accumulate(np.where(should_enqueue, induced_keys, keys[-1]))
            < keys
        )
        batch_size = out_of_order.argmax() or len(head)
        queue.pop(batch_size)

        symbols = np.concatenate([[last_symbol], keys[:batch_size] >> SYMBOL_SHIFT])
        is_induced = np.concatenate(
            [[last_induced], keys[:batch_size] & SEED_FLAG == 0]
        )
        positions = np.concatenate([[last_position], positions[:batch_size]])
        same_symbol = symbols[1:] == symbols[:-1]
        lcp = lcp[:batch_size] * same_symbol
        # The LCP between a bucket's last induced suffix and its first seed is unknown, so compute it directly.
        if len(
            boundaries := (same_symbol & (is_induced[:-1] > is_induced[1:])).nonzero()[
                0
            ]
        ):
            lcp[boundaries] = _extend_lcp(
                text,
                positions[boundaries],
                positions[boundaries + 1],
                np.ones(len(boundaries), np.int64),
            )

        sources = should_enqueue[:batch_size].nonzero()[0]
        sources = sources[induced_keys[sources].argsort()]
        entries = np.empty((len(sources), 3), np.int64)
        entries[:, 0], entries[:, 1] = induced_keys[sources], positions[sources + 1] - 1
        entries[:, 2] = 1 + lcp_tracker.since_last(
            text.take(entries[:, 1]), sources, lcp, seq_num
        )
        queue.push(entries)
        yield positions[1:], lcp, is_induced[1:]
        seq_num = seq_num + batch_size
        last_symbol = symbols[-1]
        last_position = positions[-1]
        last_induced = is_induced[-1]


def _seed_queue(
    text: np.ndarray, seeds: Suffixes, direction: int, queue: SpillingQueue
) -> SpillingQueue:
    """Enqueue the seeds so that they pop in reverse order. Each takes the LCP of the next seed in the input."""
    seq_num, pending = UNBOUNDED_LCP, np.empty(0, np.int64)

    def push(positions: np.ndarray, shared: np.ndarray) -> None:
        keys = (
            text[positions].astype(np.int64) * (direction << SYMBOL_SHIFT)
            + SEED_FLAG
            + seq_num
        )
        keys -= np.arange(len(positions))
        queue.push(
            np.column_stack([keys, positions, shared]).take(keys.argsort(), axis=0)
        )

    for positions, lcp in seeds:
        ready = np.append(pending, positions[:-1])
        push(ready, lcp[1 - len(pending) :])
        seq_num, pending = seq_num - len(ready), positions[-1:]
    push(pending, np.zeros(len(pending), np.int64))
    return queue


class _LcpMinTracker:
    """Track the minimum LCP seen since a suffix starting with each symbol was last enqueued.

    The LCP of two suffixes enqueued consecutively in the same bucket is one plus the LCP of their source suffixes,
    which is this minimum. A monotonic stack retains only the earlier LCPs that are smaller than all later ones.
    """

    def __init__(self, alphabet_size: int):
        self._queued_at = np.zeros(alphabet_size, np.int32)
        self._times = np.array([UNBOUNDED_LCP])
        self._lengths = np.array([UNBOUNDED_LCP])

    def since_last(
        self, symbols: np.ndarray, sources: np.ndarray, shared: np.ndarray, seq_num: int
    ) -> np.ndarray:
        """Return the minimum LCP for each source in a batch, then update the tracker with that batch.

        ``sources`` are indices into the LCP array ``shared`` and must be ordered by symbol.
        """
        min_lcp = np.zeros(len(sources), np.int64)
        if len(sources):
            min_lcp[1:] = np.minimum.reduceat(
                np.concatenate([shared, [0]], dtype=np.int32), sources + 1
            )[:-1]
            boundaries = np.concatenate(
                [[True], symbols[1:] != symbols[:-1], [True]]
            ).nonzero()[0]
            first_indices = boundaries[:-1]
            last_indices = boundaries[1:] - 1
            previous_min = self._lengths[
                self._times.searchsorted(
                    self._queued_at[symbols[first_indices]], "right"
                )
            ]
            min_lcp[first_indices] = np.minimum(
                previous_min, np.minimum.accumulate(shared)[sources[first_indices]]
            )
            self._queued_at[symbols[last_indices]] = seq_num + sources[last_indices]

        reverse_cummin = np.minimum.accumulate(
            np.concatenate([[UNBOUNDED_LCP], shared[::-1]])
        )[::-1]
        minima_indices = (shared < reverse_cummin[1:]).nonzero()[0]
        retained_count = self._lengths.searchsorted(reverse_cummin[0])
        self._times = np.concatenate(
            [self._times[:retained_count], seq_num + minima_indices, [UNBOUNDED_LCP]]
        )
        self._lengths = np.concatenate(
            [self._lengths[:retained_count], shared[minima_indices], [UNBOUNDED_LCP]]
        )
        return min_lcp


def _extend_lcp(
    text: np.ndarray, first: np.ndarray, second: np.ndarray, known: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each suffix pair by direct comparison, extending the lower bounds in ``known`` in place."""
    max_lcp = len(text) - np.maximum(first, second)
    active = (known < max_lcp).nonzero()[0]
    while len(active):
        active = active[
            text[first[active] + known[active]] == text[second[active] + known[active]]
        ]
        known[active] += 1
        active = active[known[active] < max_lcp[active]]
    return known


def _select_marked_suffixes(blocks: Iterable[tuple]) -> Suffixes:
    """Filter to the marked suffixes. The LCP of two marked suffixes is the minimum over the range between them."""
    carry = UNBOUNDED_LCP
    for positions, lcp, mask in blocks:
        min_lcp = np.minimum.reduceat(
            np.append(lcp, UNBOUNDED_LCP), np.append(0, np.flatnonzero(mask) + 1)
        )
        min_lcp[0] = min(min_lcp[0], carry)
        carry = min_lcp[-1]
        if len(min_lcp) > 1:
            yield positions[mask], min_lcp[:-1]


def _coalesce_blocks(batches: Iterable[tuple]) -> Iterator[tuple]:
    """Concatenate small batches into larger blocks."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + len(batch[0])) >= BLOCK_ROWS:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, size = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
