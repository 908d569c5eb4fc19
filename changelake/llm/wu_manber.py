"""Multi-pattern matching on byte strings (Wu and Manber, 1994)."""

from collections.abc import Iterator

import numpy as np

from changelake.llm.texts import (
    GOLDEN_RATIO_64,
    TextBatch,
    sliding_uint64,
    chunk_by_weight,
    concat_ranges,
)

# Shifts are bounded by the shortest pattern, so short patterns get separate tables to avoid slowing down the rest.
LENGTH_CLASSES = (6, 12, 24)
MAX_PREFIX_BYTES = 64
LANE_BYTES = 512
COMPARISONS_PER_BATCH = 1 << 19


class PatternSet:
    """A set of non-empty patterns, preprocessed for searching."""

    def __init__(self, patterns: TextBatch):
        self.sizes = patterns.sizes
        self._starts = patterns.offsets[:-1]
        length_classes = np.searchsorted(LENGTH_CLASSES, patterns.sizes, "right")
        self._padded = np.append(patterns.data, np.zeros(8, np.uint8))
        self._tables = [
            _SearchTables(patterns, np.flatnonzero(length_classes == class_id))
            for class_id in np.unique(length_classes)
        ]

    def occurrences(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions and pattern indices for all matches, including overlapping ones."""
        text_words = sliding_uint64(data)
        for tables in self._tables:
            for positions, pattern_ids in tables.candidates(text_words):
                in_bounds = positions + self.sizes[pattern_ids] <= len(data)
                positions = positions[in_bounds]
                pattern_ids = pattern_ids[in_bounds]
                is_match = self._confirm(
                    text_words,
                    positions,
                    self._starts[pattern_ids],
                    self.sizes[pattern_ids],
                )
                yield positions[is_match], pattern_ids[is_match]

    def _confirm(
        self,
        text_words: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Compare each candidate with its pattern, eight bytes at a time."""
        pattern_words = np.ndarray(
            len(self._padded) - 7, "<u8", self._padded, strides=1
        )
        is_match = np.ones(len(positions), bool)
        pending = np.arange(len(positions))
        offset = 0
        while len(pending):
            excess_bits = 8 * np.maximum(offset + 8 - sizes[pending], 0).astype(
                np.uint64
            )
            is_match[pending] = (
                text_words[positions[pending] + offset]
                ^ pattern_words[starts[pending] + offset]
            ) << excess_bits == 0
            offset += 8
            pending = pending[is_match[pending] & (sizes[pending] > offset)]
        return is_match


class _SearchTables:
    """Shift table and hash buckets for patterns of similar length, built on their ``reach``-byte prefixes."""

    def __init__(self, patterns: TextBatch, pattern_ids: np.ndarray):
        self.reach = min(int(patterns.sizes[pattern_ids].min()), MAX_PREFIX_BYTES)
        self.block = min(8, self.reach // 2 + 1)
        self.last = self.reach - self.block
        self.bits = int(
            np.clip((len(pattern_ids) * (self.last + 1)).bit_length() + 2, 12, 24)
        )

        pattern_words = sliding_uint64(patterns.data)
        starts = patterns.offsets[pattern_ids]
        self.shifts = np.full(1 << self.bits, self.last + 1, np.uint8)
        for offset in range(self.last + 1):
            self.shifts[self._hash(pattern_words[starts + offset])] = self.last - offset
        keys = self._bucket(pattern_words, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.members = pattern_ids[order]

    def candidates(
        self, text_words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate positions, each paired with the patterns in its hash bucket."""
        positions = self._stops(text_words)
        keys = self._bucket(text_words, positions)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for chunk in chunk_by_weight(counts, COMPARISONS_PER_BATCH):
            yield np.repeat(positions[chunk], counts[chunk]), self.members[
                concat_ranges(bucket_starts[chunk], counts[chunk])
            ]

    def _stops(self, text_words: np.ndarray) -> np.ndarray:
        """Return the zero-shift positions. The text is split into lanes whose cursors advance in one vectorized step."""
        cursors = np.arange(0, len(text_words) - self.reach, LANE_BYTES)
        lane_ends = np.minimum(cursors + LANE_BYTES, len(text_words) - self.reach)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._hash(text_words[cursors + self.last])]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(positions)

    def _bucket(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Build bucket keys from the hashes of the prefix's last block (high bits) and first block (low bits)."""
        return self._hash(words[positions + self.last]) << self.bits | self._hash(
            words[positions]
        )

    def _hash(self, words: np.ndarray) -> np.ndarray:
        return (
            (words & (1 << 8 * self.block) - 1) * GOLDEN_RATIO_64 >> 64 - self.bits
        ).view(np.int64)
