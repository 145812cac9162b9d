"""Build and query sharded n-gram counts for a whole corpus.

An n-gram key is a 64-bit hash whose lowest bit is 0 for unigrams. Each shard covers a hash range
and stores exact unigram counts, plus higher-order n-gram counts in a log-frequency Bloom filter.
Tasks pre-aggregate each batch before the shuffle, so frequent n-grams do not cause skew.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import total
from aforo.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    to_binary_array,
    lengths_to_offsets,
    combine_hashes,
    find_run_offsets,
    from_binary_array,
    segment_positions,
    segment_sums,
)
from aforo.llm.batches import (
    Batches,
    map_batches,
    slice_batches,
    iter_sorted_groups,
    text_of,
)
from aforo.llm.bloom import LogFrequencyFilter
from aforo.operators.sizing import shuffle_partitions
from aforo.sinks.scratch import materialize_with_metrics

COUNTING_SLICE_BYTES = 4 << 20
# Terminates every text and serves as the context for its first word.
BOUNDARY_TOKEN = GOLDEN_RATIO_64 & ~np.uint64(1)
SHARD_PARTS = ("filter", "words", "word_counts")

_SHARDS_PER_TASK = 4


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys, indexed by ``[n - 1, last token]``, and each text's token offsets.

    Tokens are the ASCII-lowercased words followed by ``BOUNDARY_TOKEN``. An n-gram can extend back
    at most to the boundary before its text; entries for longer n-grams are undefined.
    """
    words = Words(pc.ascii_lower(texts))
    offsets = words.bounds + np.arange(len(words.bounds))
    keys = np.empty((order, offsets[-1]), np.uint64)
    keys[0] = np.insert(words.hashes & ~np.uint64(1), words.bounds[1:], BOUNDARY_TOKEN)
    for context_length in range(1, order):
        context = np.roll(keys[context_length - 1], 1)
        context[offsets[:-1]] = BOUNDARY_TOKEN
        keys[context_length] = combine_hashes(context, keys[0]) | 1
    return keys, offsets


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int64)


def split_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of sorted ``keys`` and each shard's offsets into ``keys``."""
    shard_ids = get_shard_ids(keys, shards)
    offsets = find_run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], offsets


def repartition_by_shard(rows: DataFrame, shards: int, *then_by: Column) -> DataFrame:
    """Repartition and sort ``rows`` by ``shard``, with a bounded number of shards per task."""
    num_partitions = max(shuffle_partitions(rows), math.ceil(shards / _SHARDS_PER_TASK))
    partitioned = rows.repartitionById(
        num_partitions, F.expr(f"int(shard % {num_partitions})")
    )
    return partitioned.sortWithinPartitions("shard", *then_by)


@dataclass(frozen=True)
class Shards:
    """A contiguous in-memory range of the ``total`` shards, starting at shard ``first``."""

    bloom: LogFrequencyFilter
    total: int
    first: int
    filter_bounds: np.ndarray
    filter: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def single(
        cls, bloom: LogFrequencyFilter, num_shards: int, row: Mapping
    ) -> "Shards":
        """Load one shard from a row of the counts table, treating null parts as empty."""
        parts = [np.frombuffer(row[name] or b"", np.uint64) for name in SHARD_PARTS]
        return cls(
            bloom, num_shards, row["shard"], np.array([0, len(parts[0])]), *parts
        )

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Look up counts for ``keys``: exact for unigrams, quantised for higher-order n-grams."""
        counts = np.zeros(len(keys))
        higher_order_idx = np.flatnonzero(keys & 1)
        unigram_idx = np.flatnonzero(~keys & 1)
        shard_idx = get_shard_ids(keys[higher_order_idx], self.total) - self.first
        start = self.filter_bounds[shard_idx]
        end = self.filter_bounds[shard_idx + 1]
        counts[higher_order_idx] = self.bloom.estimate(
            self.filter, keys[higher_order_idx], start, end - start
        )
        if len(self.words):
            word_idx = np.searchsorted(self.words, keys[unigram_idx]) % len(self.words)
            counts[unigram_idx] = np.where(
                self.words[word_idx] == keys[unigram_idx], self.word_counts[word_idx], 0
            )
        return counts


@dataclass(frozen=True)
class NgramCounts:
    table: DataFrame  # Materialized, one row per non-empty shard: shard and SHARD_PARTS
    order: int
    bloom: LogFrequencyFilter
    shards: int
    tokens: int
    vocabulary: int
    size_in_bytes: int

    def load(self) -> Shards:
        """Collect all shards, one partition at a time. Check ``size_in_bytes`` before calling."""
        lengths = np.zeros((len(SHARD_PARTS), self.shards), int)
        for row in self.table.select("shard", "filter_words", "vocabulary").collect():
            lengths[:, row.shard] = row.filter_words, row.vocabulary, row.vocabulary
        part_offsets = [lengths_to_offsets(part_lengths) for part_lengths in lengths]
        dtypes = (np.uint64, np.uint64, np.min_scalar_type(self.tokens))
        parts = [
            np.empty(offsets[-1], dtype) for offsets, dtype in zip(part_offsets, dtypes)
        ]
        for row in self.table.select("shard", *SHARD_PARTS).toLocalIterator():
            for name, part, offsets in zip(SHARD_PARTS, parts, part_offsets):
                part[offsets[row.shard] : offsets[row.shard + 1]] = np.frombuffer(
                    row[name], np.uint64
                )
        return Shards(self.bloom, self.shards, 0, part_offsets[0], *parts)


def count_ngrams(
    docs: DataFrame,
    order: int = 2,
    bloom: LogFrequencyFilter = LogFrequencyFilter(),
    text: str = "text",
    text_bytes_per_shard: int = 2 << 20,
) -> NgramCounts:
    """Count all n-grams of up to ``order`` tokens across all texts, without pruning.

    Null texts are treated as empty and contribute only the boundary token. Rows are not
    deduplicated. The number of shards scales with the corpus, so shard size stays bounded.
    """
    texts = docs.select(text_of(text).alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(shuffle_partitions(docs), math.ceil(text_bytes / text_bytes_per_shard))
    partial_counts = map_batches(
        texts,
        partial(_count_batches, order, shards),
        "shard long, keys binary, counts binary",
    )
    table, metrics = materialize_with_metrics(
        map_batches(
            repartition_by_shard(partial_counts, shards),
            partial(_build_shards, bloom),
            "shard long, tokens long, vocabulary long, filter_words long, "
            + ", ".join(f"{name} binary" for name in SHARD_PARTS),
        ),
        tokens=total("tokens"),
        vocabulary=total("vocabulary"),
        size_in_bytes=total(F.expr("8 * filter_words + 16 * vocabulary")),
    )
    return NgramCounts(table, order, bloom, shards, **metrics)


def _count_batches(order: int, shards: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, COUNTING_SLICE_BYTES):
        keys, text_offsets = ngram_keys(batch["text"], order)
        is_valid = np.arange(order)[:, None] <= segment_positions(text_offsets) + 1
        sorted_keys = np.sort(keys[is_valid])
        run_offsets = find_run_offsets(sorted_keys)
        keys = sorted_keys[run_offsets[:-1]]
        counts = np.diff(run_offsets).astype(np.uint32)
        shard_ids, shard_offsets = split_by_shard(keys, shards)
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "keys": to_binary_array(keys, shard_offsets),
                "counts": to_binary_array(counts, shard_offsets),
            }
        )


def _build_shards(bloom: LogFrequencyFilter, batches: Batches) -> Batches:
    for (shard_id,), group in groupby(
        iter_sorted_groups(batches, ["shard"]), itemgetter(0)
    ):
        keys, counts = _merge_counts(batch for _, batch in group)
        is_higher_order = (keys & 1).astype(bool)
        filter_bits = bloom.build(keys[is_higher_order], counts[is_higher_order])
        words = keys[~is_higher_order]
        row = {
            "shard": shard_id,
            "tokens": int(counts[~is_higher_order].sum()),
            "vocabulary": len(words),
            "filter_words": len(filter_bits),
            "filter": filter_bits.tobytes(),
            "words": words.tobytes(),
            "word_counts": counts[~is_higher_order].tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])


def _merge_counts(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's partial counts into sorted keys and totals, one batch in memory at a time."""
    keys, counts = np.empty((2, 0), np.uint64)
    for batch in batches:
        keys = np.append(keys, from_binary_array(batch["keys"], np.uint64)[0])
        counts = np.append(counts, from_binary_array(batch["counts"], np.uint32)[0])
        sort_idx = np.argsort(keys)
        run_offsets = find_run_offsets(keys[sort_idx])
        keys = keys[sort_idx[run_offsets[:-1]]]
        counts = segment_sums(counts[sort_idx], run_offsets)
    return keys, counts
