"""Vectorized operations on the bytes, words, lines and hashes of a batch of texts.

A batch is stored as a flat array with ``offsets`` that split it into segments: segment *i* is
``offsets[i]:offsets[i + 1]``.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with an integer into a new, order-sensitive hash."""
    return mix64(
        hashes * GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


def hash_seeds(count: int, seed: int) -> np.ndarray:
    """Generate seeds for a hash family, reproducible across machines and NumPy versions."""
    return combine_hashes(mix64(np.arange(1, count + 1, dtype=np.uint64)), seed)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating nulls as empty lists."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment into a binary value, which Spark transfers much faster than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column, treating nulls as empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = raw.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        raw.offset : raw.offset + len(raw) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_binary_array(
    binary_array: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``to_binary_array`` into values and offsets."""
    data, byte_offsets = text_bytes(binary_array)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


@dataclass(frozen=True)
class Lines:
    """The non-blank lines in a batch of texts, delimited by line feeds."""

    word_bounds: np.ndarray  # offsets that group words into lines
    bounds: np.ndarray  # offsets that group lines into texts
    numbers: (
        np.ndarray
    )  # zero-based line numbers within each text, counting blank lines


class Words:
    """The words in a batch of texts, split on ASCII whitespace (space and bytes 9 to 13).

    Word *i* is ``content[starts[i]:ends[i]]``. The ``bounds`` offsets group words into texts.
    """

    def __init__(self, texts: pa.Array):
        self.content, self._text_bounds = text_bytes(texts)
        in_word = np.zeros(len(self.content) + 2, bool)
        in_word[1:-1] = (self.content != 32) & (self.content - np.uint8(9) > 4)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self._text_bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self._text_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        heads = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine_hashes(mix64(heads), lengths)

        long_words = np.flatnonzero(lengths > 8)
        tail_offsets = lengths_to_offsets((lengths[long_words] - 1) // 8)
        word_ids = long_words[segment_ids(tail_offsets)]
        byte_offsets = 8 * (segment_positions(tail_offsets) + 1)
        chunk_sizes = np.minimum(lengths[word_ids] - byte_offsets, 8)
        tails = (
            windows[self.starts[word_ids] + byte_offsets] & _LOW_BYTE_MASKS[chunk_sizes]
        )
        hashes[long_words] += segment_sums(
            combine_hashes(mix64(tails), -byte_offsets), tail_offsets
        )
        return hashes

    @cached_property
    def lines(self) -> Lines:
        newlines = np.flatnonzero(self.content == 10)
        word_offsets = np.union1d(np.searchsorted(self.starts, newlines), self.bounds)
        offsets = np.searchsorted(word_offsets, self.bounds)
        newlines_before_line = np.searchsorted(newlines, self.starts[word_offsets[:-1]])
        newlines_before_text = np.searchsorted(newlines, self._text_bounds)[
            segment_ids(offsets)
        ]
        return Lines(word_offsets, offsets, newlines_before_line - newlines_before_text)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and the offsets that group them by text.

        A text with fewer than ``size`` words yields one shingle, or none if it has no words.
        """
        word_counts = np.diff(self.bounds)
        positions = segment_positions(self.bounds)
        words_left = np.repeat(word_counts, word_counts) - positions
        hashes = self.hashes.copy()
        for step in range(1, size):
            extended_hashes = combine_hashes(hashes[:-step], self.hashes[step:])
            np.copyto(hashes[:-step], extended_hashes, where=words_left[:-step] > step)
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        return hashes[(words_left >= size) | (positions == 0)], lengths_to_offsets(
            shingle_counts
        )


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, with their counts and offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    run_offsets = find_run_offsets(sorted_values, segment_ids(offsets))
    return (
        sorted_values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )
