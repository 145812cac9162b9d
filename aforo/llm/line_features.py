"""Language-independent numeric features for lines of text."""

import string

import numpy as np
import pyarrow as pa

from aforo.llm.arrays import (
    Words,
    combine_hashes,
    find_run_offsets,
    segment_ids,
    segment_sums,
)

# Each byte class's fraction of a line is a feature. Non-ASCII characters count by UTF-8 lead byte.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "non_ascii": bytes(range(0xC0, 0x100)),
    "punctuation": b".,;:'\"-()",
    "exclamation": b"!?",
    "separators": b"|/\\<>[]{}",
    "symbols": b"#$%&*+=@^_`~",
}
_SENTENCE_ENDS = np.frombuffer(b'.?"', np.uint8)
_SHORT_WORD_BYTES = 3

_BYTE_TO_CLASS = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _kind, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members)] = _kind

FEATURES = (
    *_BYTE_CLASSES,
    "length",
    "word_length",
    "short_words",
    "repeated_words",
    "repeated_pairs",
    "stutter",
    "starts_upper",
    "ends_sentence",
)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``FEATURES`` and byte length of each non-blank line, and per-text line offsets."""
    words = Words(texts)
    offsets = words.lines.word_bounds
    starts = words.starts[offsets[:-1]]
    ends = words.ends[offsets[1:] - 1]
    line_lengths = ends - starts
    word_counts = np.diff(offsets)

    def average_per_line(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, offsets, np.int64) / word_counts

    # The gaps between lines contain only whitespace, which belongs to no byte class.
    byte_offsets = np.append(starts, len(words.content))
    class_ids = _BYTE_TO_CLASS[words.content[byte_offsets[0] :]]
    num_bins = len(_BYTE_CLASSES) + 1
    histogram = np.bincount(
        segment_ids(byte_offsets) * num_bins + class_ids,
        minlength=len(starts) * num_bins,
    )
    class_fractions = histogram.reshape(-1, num_bins)[:, :-1] / line_lengths[:, None]

    line_ids = segment_ids(offsets)
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[offsets[:-1]] = 0
    word_lengths = words.ends - words.starts
    features = np.column_stack(
        [
            np.sqrt(class_fractions),
            np.log1p(line_lengths),
            np.log(average_per_line(word_lengths)),
            average_per_line(word_lengths <= _SHORT_WORD_BYTES),
            1 - _count_distinct(words.hashes, line_ids) / word_counts,
            1
            - _count_distinct(combine_hashes(prev_hashes, words.hashes), line_ids)
            / word_counts,
            average_per_line(prev_hashes == words.hashes),
            np.isin(words.content[starts], list(_BYTE_CLASSES["upper_case"])),
            np.isin(words.content[ends - 1], _SENTENCE_ENDS),
        ]
    )
    return features, line_lengths, words.lines.bounds


def _count_distinct(hashes: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
    keys = np.sort(line_ids << 32 | (hashes >> 32).astype(np.int64))
    return np.bincount(keys[find_run_offsets(keys)[:-1]] >> 32)
