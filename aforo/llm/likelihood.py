"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

If the model's measured size is within the broadcast threshold, it is broadcast and scoring takes
one pass with no shuffle. Larger models stay sharded, and each batch of texts sends its distinct
n-grams to the shards for lookup. Both strategies produce the same scores.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aforo.llm.arrays import (
    to_binary_array,
    find_run_offsets,
    from_binary_array,
    segment_sums,
)
from aforo.llm.batches import (
    Batches,
    ColumnAppender,
    add_columns,
    map_batches,
    slice_batches,
    iter_sorted_groups,
    text_of,
)
from aforo.llm.bloom import LogFrequencyFilter
from aforo.llm.ngram_counts import (
    BOUNDARY_TOKEN,
    COUNTING_SLICE_BYTES,
    SHARD_PARTS,
    NgramCounts,
    Shards,
    repartition_by_shard,
    count_ngrams,
    split_by_shard,
    ngram_keys,
)
from aforo.llm.tables import in_fold, read_corpus_table
from aforo.sinks.scratch import materialize

_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities.

    Unigrams use additive smoothing: ``(count + added) / (tokens + added * (vocabulary + 1))``. Each
    higher order is interpolated with the next lower one, Witten-Bell style: a context seen *c*
    times reserves ``novelty * c ** growth`` counts for the lower-order model. This is a Heaps' law
    estimate of the context's number of distinct successors, which avoids storing that number.
    """

    added: float = 0.1
    novelty: float = 12.0
    growth: float = 0.7


def score_texts(
    docs: DataFrame,
    counts: NgramCounts,
    smoothing: Smoothing = Smoothing(),
    text: str = "text",
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` columns.

    ``score`` is the log10 probability of the whole text, including the end token. ``base_score`` is
    the same using only exact unigram counts. ``n_known`` counts the tokens seen in training. Null,
    empty and blank texts are scored as a single end token. A model trained on no texts scores 0.
    All rows are preserved, and existing columns with these names are replaced.
    """
    score_fn = partial(
        _score_batch, counts.order, counts.tokens, counts.vocabulary, smoothing
    )
    if counts.size_in_bytes > max_broadcast_bytes:
        return _score_by_shards(
            ColumnAppender(docs, text_of(text), _SCORE_SCHEMA, [text]), counts, score_fn
        )
    model = docs.sparkSession.sparkContext.broadcast(counts.load())
    return add_columns(
        docs,
        text_of(text),
        _SCORE_SCHEMA,
        lambda texts: score_fn(model.value.counts, texts),
        [text],
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on 90% of the corpus.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    counts = count_ngrams(docs.filter(~held_out))
    scored_df = score_texts(
        docs.select("doc_id", held_out.alias("held_out"), "text"), counts
    )
    train_tokens = F.lit(counts.tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _score_batch(
    order: int,
    tokens: int,
    vocabulary: int,
    smoothing: Smoothing,
    look_up: Callable[[np.ndarray], np.ndarray],
    texts: pa.Array,
) -> list[np.ndarray]:
    keys, offsets = ngram_keys(texts, order)
    unique_keys, inverse = np.unique(
        np.append(keys, BOUNDARY_TOKEN), return_inverse=True
    )
    counts = look_up(unique_keys)[inverse]
    (unigram_counts, *higher_order_counts), start_count = (
        counts[:-1].reshape(keys.shape),
        counts[-1],
    )

    unigram_probs = (unigram_counts + smoothing.added) / (
        tokens + smoothing.added * (vocabulary + 1)
    )
    probs, ngram_counts = unigram_probs, unigram_counts
    for estimated_counts in higher_order_counts:
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]], start_count = start_count, 0
        # An n-gram cannot outnumber its prefix or suffix; capping fixes many Bloom filter errors.
        ngram_counts = np.minimum(
            estimated_counts, np.minimum(context_counts, ngram_counts)
        )
        backoff_mass = (
            smoothing.novelty * np.maximum(context_counts, 1) ** smoothing.growth
        )
        probs = (ngram_counts + backoff_mass * probs) / (context_counts + backoff_mass)
    n_known = segment_sums(unigram_counts > 0, offsets, np.int64)
    return [
        np.diff(offsets),
        n_known,
        *(segment_sums(np.log10(p), offsets) for p in (unigram_probs, probs)),
    ]


def _score_by_shards(
    appender: ColumnAppender, counts: NgramCounts, score_fn: Callable
) -> DataFrame:
    """Score texts by looking up their n-grams in the sharded model.

    Rows are materialized with chunk IDs (``parcel``) so responses still match after a task retry.
    """
    chunk_schema = StructType(
        [StructField("parcel", LongType()), *appender.inputs.schema]
    )
    chunks_df = materialize(
        map_batches(appender.inputs, _assign_chunk_ids, chunk_schema)
    )
    requests_df = map_batches(
        chunks_df.select("parcel", "source"),
        partial(_build_lookup_requests, counts.order, counts.shards),
        "shard long, parcel long, keys binary",
    )
    shards_df = counts.table.select("shard", *SHARD_PARTS)
    combined_df = shards_df.unionByName(requests_df, allowMissingColumns=True)
    responses_df = map_batches(
        repartition_by_shard(combined_df, counts.shards, F.asc_nulls_first("parcel")),
        partial(_resolve_lookup_requests, counts.bloom, counts.shards),
        "parcel long, keys binary, counts binary",
    )

    def score_chunk(rows: pa.Table, responses: pa.Table) -> pa.Table:
        keys = from_binary_array(responses["keys"].combine_chunks(), np.uint64)[0]
        key_counts = from_binary_array(responses["counts"].combine_chunks(), float)[0]
        order = np.argsort(keys)
        batch = pa.concat_batches(rows.drop_columns("parcel").to_batches())
        scores = score_fn(
            lambda query: key_counts[order][keys[order].searchsorted(query)],
            batch["source"],
        )
        return pa.Table.from_batches([ColumnAppender.extended(batch, scores)])

    cogrouped = chunks_df.groupBy("parcel").cogroup(responses_df.groupBy("parcel"))
    return cogrouped.applyInArrow(score_chunk, appender.schema).toDF(*appender.names)


def _assign_chunk_ids(batches: Batches) -> Batches:
    first_id = TaskContext.get().partitionId() << 32
    for chunk_id, batch in enumerate(
        slice_batches(batches, COUNTING_SLICE_BYTES), first_id
    ):
        yield batch.add_column(0, "parcel", pa.repeat(chunk_id, len(batch)))


def _build_lookup_requests(order: int, shards: int, batches: Batches) -> Batches:
    for (chunk_id,), rows in iter_sorted_groups(batches, ["parcel"]):
        keys = np.sort(np.append(ngram_keys(rows["source"], order)[0], BOUNDARY_TOKEN))
        keys = keys[find_run_offsets(keys)[:-1]]
        shard_ids, offsets = split_by_shard(keys, shards)
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "parcel": np.full(len(shard_ids), chunk_id),
                "keys": to_binary_array(keys, offsets),
            }
        )


def _resolve_lookup_requests(
    bloom: LogFrequencyFilter, shards: int, batches: Batches
) -> Batches:
    for _, shard_batches in groupby(
        iter_sorted_groups(batches, ["shard"]), itemgetter(0)
    ):
        shard = None
        for _, rows in shard_batches:
            shard = shard or Shards.single(bloom, shards, rows[:1].to_pylist()[0])
            requests = rows.select(["parcel", "keys"]).drop_null()
            keys, offsets = from_binary_array(requests["keys"], np.uint64)
            yield requests.append_column(
                "counts", to_binary_array(shard.counts(keys), offsets)
            )
