import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aforo.llm.arrays import Words, distinct_per_segment, segment_sums
from aforo.llm.batches import slice_batches

WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0d]+")
batches_of_texts = st.lists(
    st.none() | st.text("ab \n\t\x00\x1cé", max_size=40), max_size=6
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def split(text: str | None) -> list[bytes]:
    return WORD_PATTERN.findall((text or "").encode())


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@deterministic_settings
@given(batches_of_texts)
def test_words_match_regex_and_hash_without_collisions(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert [
        words.content[a:b].tobytes() for a, b in zip(words.starts, words.ends)
    ] == expected
    assert np.diff(words.bounds).tolist() == [len(split(text)) for text in texts]
    assert_one_to_one(expected, words.hashes)


@deterministic_settings
@given(batches_of_texts)
def test_skipping_blank_lines_preserves_line_numbers(texts):
    lines = Words(pa.array(texts, pa.string())).lines
    expected = [
        [
            (n, len(split(line)))
            for n, line in enumerate((text or "").split("\n"))
            if split(line)
        ]
        for text in texts
    ]
    actual = list(zip(lines.numbers, np.diff(lines.word_bounds)))
    assert [actual[a:b] for a, b in zip(lines.bounds, lines.bounds[1:])] == expected


@deterministic_settings
@given(batches_of_texts, st.integers(1, 5))
def test_shingles_do_not_cross_document_boundaries(texts, size):
    hashes, bounds = Words(pa.array(texts, pa.string())).shingles(size)
    expected = [
        [
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(split, texts)
    ]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    assert_one_to_one(
        [shingle for doc_shingles in expected for shingle in doc_shingles], hashes
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * n + "b" + "a" * (99 - n) for n in range(100)]
    assert len(set(Words(pa.array(variants)).hashes)) == 100


def test_empty_segments_have_no_distinct_values_and_sum_to_zero():
    values = np.array([5, 3, 5, 5])
    bounds = np.array([0, 0, 3, 3, 4, 4])
    assert segment_sums(values, bounds).tolist() == [0, 13, 0, 5, 0]
    distinct = [part.tolist() for part in distinct_per_segment(values, bounds)]
    assert distinct == [[3, 5, 5], [1, 2, 1], [0, 0, 2, 2, 3, 3]]


def test_slice_batches_limits_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 30, "cc", "dd"]})
    assert [len(part) for part in slice_batches([batch, batch[:0]], 10)] == [3, 2]
