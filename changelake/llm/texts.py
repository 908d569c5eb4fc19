"""Text batches stored as contiguous UTF-8 byte arrays for vectorized processing."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

OTHER, SPACE, NUMBER, MARK, LETTER = range(5)
SPACE_BYTE = ord(" ")
# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self, data_type: pa.DataType | None = None) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(data_type or pa.large_string(), len(self), buffers)

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Dictionary-encode the batch, returning the distinct texts and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return self.of(encoded.dictionary), encoded.indices.to_numpy()

    def lowered(self) -> Self:
        return self.of(pc.utf8_lower(self.to_arrow()))

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Decode the code points that start at the given byte positions."""
        lead_bytes = self.data[positions].astype(np.int32)
        continuation_counts = (
            (lead_bytes >= 0xC0).astype(np.int32)
            + (lead_bytes >= 0xE0)
            + (lead_bytes >= 0xF0)
        )
        decoded = np.where(
            continuation_counts > 0,
            lead_bytes & (0x3F >> continuation_counts),
            lead_bytes,
        )
        for offset in range(1, continuation_counts.max(initial=0) + 1):
            has_byte = continuation_counts >= offset
            decoded[has_byte] = (
                decoded[has_byte] << 6 | self.data[positions[has_byte] + offset] & 0x3F
            )
        return decoded

    def classes(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        table = _character_classes()
        classes = np.frombuffer(
            bytearray(self.data).translate(table[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        is_lead_byte = self.data[non_ascii] >= 0xC0
        classes[non_ascii] = table[self.code_points(non_ascii[is_lead_byte])][
            np.cumsum(is_lead_byte) - 1
        ]
        return classes

    def in_characters(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to character offsets by counting the batch's characters that start before each."""
        return positions - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), positions
        )

    def runs(self, mask: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries, and their start offsets."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        inclusive_ends = np.flatnonzero(mask & ~continues_run[1:])
        return (
            type(self)(self.data[mask], sizes_to_offsets(inclusive_ends - starts + 1)),
            starts,
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a text batch, with A-Z lower-cased and a single space on either side of each word.

    Word ``w`` lies between the spaces at ``gaps[w]`` and ``gaps[w + 1]``, so consecutive words form one slice
    of ``data``. Text ``i`` contains the words from ``firsts[i]`` up to, but excluding, ``firsts[i + 1]``.
    """

    data: np.ndarray
    gaps: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, separators: Iterable[int]) -> Self:
        table = bytearray(
            bytes.maketrans(
                string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
            )
        )
        for separator in separators:
            table[separator] = SPACE_BYTE
        data = np.frombuffer(
            np.insert(texts.data, texts.offsets, SPACE_BYTE).tobytes().translate(table),
            np.uint8,
        )
        is_space = data == SPACE_BYTE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        boundaries = texts.offsets + np.arange(len(texts) + 1)
        data = np.delete(data, extra_spaces)
        gaps = np.flatnonzero(data == SPACE_BYTE)
        return cls(
            data,
            gaps,
            np.searchsorted(
                gaps, boundaries - np.searchsorted(extra_spaces, boundaries, "right")
            ),
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the leading and trailing space offsets of each n-gram of ``length`` words.

        A text with fewer words yields a single window, unless it has no words at all.
        """
        word_counts = np.diff(self.firsts)
        window_counts = np.maximum(word_counts - length + 1, word_counts > 0)
        text_idx = np.repeat(np.arange(len(word_counts)), window_counts)
        first_words = concat_ranges(self.firsts[:-1], window_counts)
        return (
            text_idx,
            self.gaps[first_words],
            self.gaps[first_words + np.minimum(word_counts, length)[text_idx]],
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment, delimited by ``offsets``, that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier entry gets its own slice."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(find_segment_indices(offsets, offsets[start] + max_weight))
        )
        yield slice(start, end)
        start = end


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def to_list_array(
    values: pa.Array | np.ndarray, row_idx: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by ``row_idx``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(row_count + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class. Letters and numbers follow Arrow's Unicode tables."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    alphabet = code_points.tobytes().decode("utf-32-le")
    sizes = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    characters = TextBatch(
        np.frombuffer(alphabet.encode(), np.uint8), sizes_to_offsets(sizes)
    ).to_arrow()
    table = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in ((SPACE, r"\p{White_Space}+"), (MARK, r"\p{M}+")):
        for match in regex.finditer(pattern, alphabet):
            table[match.start() : match.end()] = char_class
    table[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    table[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    return table
