"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of terms weighted by term frequency. Each sample in a fingerprint selects a term
and a quantised weight level, so that two texts collide with probability equal to their weighted
Jaccard similarity: the sum of the minimum counts divided by the sum of the maximum counts.

Random values come from hashing the term and the sample, so no vocabulary or shuffle is needed.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName, as_column
from aforo.llm.arrays import (
    Words,
    to_list_array,
    combine_hashes,
    distinct_per_segment,
    hash_seeds,
)
from aforo.llm.batches import add_columns, text_of

_UNIFORMS_PER_SAMPLE = 5
# Large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
_DRAWS_PER_BATCH = 8192
# Larger slices let more texts reuse the same random draws.
_SLICE_BYTES = 8 << 20
# Multiplier from the MurmurHash3 finaliser.
_HASH_MULTIPLIER = np.uint32(0x85EBCA6B)
_FLOAT_ONE_BITS = np.float32(1).view(np.uint32)


def weighted_minhash(
    terms: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    samples: int,
    seed: int = 0,
) -> np.ndarray:
    """Return weighted MinHash signatures with shape ``[bag, sample]``.

    Each value is a 32-bit hash of the selected term and level. Empty bags get all zeros.
    ``terms`` must be hashes that are unique within each bag, and ``weights`` must be positive.
    """
    signatures = np.zeros((len(offsets) - 1, samples), np.int32)
    non_empty = np.flatnonzero(np.diff(offsets))
    # Many (term, weight) pairs repeat across bags, so sample each distinct pair only once.
    codes, unique_pairs = pd.factorize(
        combine_hashes(terms, weights.astype(float).view(np.uint64))
    )
    unique_idx = np.empty(len(unique_pairs), np.intp)
    unique_idx[codes] = np.arange(len(codes))
    terms = terms[unique_idx]
    log_weights = np.log(weights[unique_idx], dtype=np.float32)
    low = terms.astype(np.uint32)
    high = (terms >> 32).astype(np.uint32)
    factors = (
        hash_seeds(samples * _UNIFORMS_PER_SAMPLE, seed)
        .astype(np.uint32)
        .reshape(samples, -1, 1)
        | 1
    )
    # Positive floats sort like their bit patterns. With the cost in the high 32 bits and the
    # (term, level) hash in the low 32, one min selects the sample and breaks ties deterministically.
    packed = np.empty(len(terms), "<i8")
    packed_by_bag = np.empty(len(codes), "<i8")
    cost = packed.view("<f4")[1::2]
    sample_hash = packed.view("<u4")[::2]
    for sample, sample_factors in enumerate(factors):
        for start in range(0, len(terms), _DRAWS_PER_BATCH):
            batch = slice(start, start + _DRAWS_PER_BATCH)
            uniforms = _hash_to_uniforms(low[batch], high[batch], sample_factors)
            cost[batch], level = _draw_weighted_sample(uniforms, log_weights[batch])
            sample_hash[batch] = (
                high[batch] + level.astype(np.int32).view(np.uint32) * _HASH_MULTIPLIER
            )
        packed.take(codes, out=packed_by_bag, mode="clip")
        signatures[non_empty, sample] = np.minimum.reduceat(
            packed_by_bag, offsets[non_empty]
        )
    return signatures


def _draw_weighted_sample(
    uniforms: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weighted term's cost and level for one sample; the lowest cost is selected."""
    # The negative log of the product of two uniform variates is Gamma(2, 1) distributed.
    (step_size, cost_scale), shift = -np.log(uniforms[:2] * uniforms[2:4]), uniforms[4]
    level = np.floor(log_weights / step_size + shift)
    return cost_scale * np.exp(step_size * (shift - level - 1)), level


def _hash_to_uniforms(
    low: np.ndarray, high: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Map the two halves of each term hash to uniforms in (0, 1) with shape ``[factor, term]``."""
    bits = low * factors
    bits += high
    bits ^= bits >> 16
    bits *= _HASH_MULTIPLIER
    # An odd mantissa with the exponent of 1.0 gives a float strictly between 1 and 2.
    bits >>= 9
    bits |= _FLOAT_ONE_BITS | 1
    return bits.view(np.float32) - 1


def text_signatures(
    texts: pa.Array, samples: int, term_words: int = 1, seed: int = 0
) -> np.ndarray:
    """Compute ``weighted_minhash`` over each text's lowercased shingles of ``term_words`` words."""
    terms, counts, offsets = distinct_per_segment(
        *Words(pc.utf8_lower(texts)).shingles(term_words)
    )
    return weighted_minhash(terms, counts, offsets, samples, seed)


def fingerprint_texts(
    docs: DataFrame,
    columns: dict[str, str] | None = None,
    samples: int = 128,
    term_words: int = 1,
    seed: int = 0,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add a fingerprint column, an array of ``samples`` integers, for each given text column.

    ``columns`` maps output names to text columns and defaults to ``{"fingerprint": "text"}``.
    Existing columns with those output names are replaced. Terms are lowercased shingles of
    ``term_words`` words. The standard error of ``estimate_similarity`` is at most
    ``0.5 / sqrt(samples)``. Columns in ``drop`` are omitted, which avoids a round trip through
    Python for text that is no longer needed.

    Texts are never truncated, and identical texts get identical fingerprints. Null, empty and
    blank texts get an all-zero fingerprint. All rows are preserved, including duplicates.
    """
    columns = columns or {"fingerprint": "text"}
    added_schema = ", ".join(f"`{name}` array<int>" for name in columns)
    compute_signatures = partial(
        text_signatures, samples=samples, term_words=term_words, seed=seed
    )

    def compute_fingerprints(rows: pa.Array) -> list[pa.Array]:
        texts = rows.flatten().dictionary_encode()
        signatures = compute_signatures(texts.dictionary)
        offsets = np.arange(len(rows) + 1) * samples
        indices_by_column = texts.indices.to_numpy().reshape(len(rows), -1).T
        return [
            to_list_array(signatures[indices].ravel(), offsets)
            for indices in indices_by_column
        ]

    texts = F.array(*map(text_of, columns.values()))
    return add_columns(
        docs, texts, added_schema, compute_fingerprints, drop, _SLICE_BYTES
    )


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint samples."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def fingerprint_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a hex string with eight digits per sample."""

    def to_hex(sample: Column) -> Column:
        return F.lpad(F.hex(sample.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")

    return F.lower(F.array_join(F.transform(as_column(fingerprint), to_hex), ""))
