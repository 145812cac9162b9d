import math
import random
from collections import Counter

import numpy as np
import pytest

from aforo.llm.arrays import hash_seeds
from aforo.llm.bloom import LogFrequencyFilter
from aforo.llm.likelihood import Smoothing, document_likelihoods, score_texts
from aforo.llm.ngram_counts import count_ngrams
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    expected_rows,
    collect_rows,
    collect_sorted_tuples,
)


def tokens_of(text: str | None) -> list:
    return [None, *(text or "").encode().lower().split(), None]


def brute_force_score(train_texts: list, text: str | None, order: int) -> float:
    """Compute the smoothed log10 likelihood from exact counts, using None as both BOS and EOS."""
    counts = Counter(
        tuple(tokens[end - size : end])
        for tokens in map(tokens_of, train_texts)
        for end in range(2, len(tokens) + 1)
        for size in range(1, min(order, end) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothing = Smoothing()
    tokens = tokens_of(text)
    score = 0
    for end in range(2, len(tokens) + 1):
        prob = (counts[(tokens[end - 1],)] + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for size in range(2, min(order, end) + 1):
            ngram = tuple(tokens[end - size : end])
            backoff_mass = (
                smoothing.novelty * max(counts[ngram[:-1]], 1) ** smoothing.growth
            )
            prob = (counts[ngram] + backoff_mass * prob) / (
                counts[ngram[:-1]] + backoff_mass
            )
        score += math.log10(prob)
    return score


def test_bloom_filter_never_underestimates_quantized_counts_and_rarely_overestimates():
    bloom = LogFrequencyFilter()
    keys = hash_seeds(40_000, 1)
    counts = np.random.default_rng(1).zipf(1.6, 20_000)
    bitset = bloom.build(keys[:20_000], counts)
    estimates = bloom.estimate(
        bitset, keys, np.zeros(40_000, int), np.full(40_000, len(bitset))
    )
    ratio = estimates[:20_000] / counts
    assert ratio.min() >= bloom.base**-0.5
    assert (ratio > bloom.base**0.5).mean() < 0.01 and (
        estimates[20_000:] > 0
    ).mean() < 0.01


@pytest.mark.parametrize("order", [1, 2, 4])
def test_high_precision_filter_matches_exact_count_scores(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("aAbcdÉé", k=rng.randrange(12))) for _ in range(80)]
    precise_filter = LogFrequencyFilter(base=1.01, bits_per_entry=512)
    counts = count_ngrams(documents(spark, texts[:60]), order, precise_filter)
    scores = collect_sorted_tuples(
        score_texts(documents(spark, texts), counts), "doc_id", "score"
    )
    expected = [brute_force_score(texts[:60], text, order) for text in texts]
    assert [score for _, score in scores] == pytest.approx(expected)


def test_edge_case_scores_match_with_and_without_broadcast(spark):
    docs = make_edge_case_documents(spark, "score", "n_tokens", "parcel", "shard")
    counts = count_ngrams(docs.filter("doc_id < 6"), order=3, text_bytes_per_shard=1)
    assert counts.shards > counts.table.count()
    broadcast_rows = collect_rows(score_texts(docs, counts))
    assert_same_rows(
        collect_rows(score_texts(docs, counts, max_broadcast_bytes=0)), broadcast_rows
    )
    sizes = {row["doc_id"]: (row["n_tokens"], row["n_known"]) for row in broadcast_rows}
    assert len(broadcast_rows) == docs.count()
    assert (sizes[0], sizes[2], sizes[3], sizes[6]) == (
        (1, 1),
        (1, 1),
        (2, 2),
        (200_001, 1),
    )


def test_handles_empty_training_and_scoring_input(spark):
    docs = documents(spark, ["a b"])
    counts = count_ngrams(docs.limit(0))
    assert collect_sorted_tuples(score_texts(docs, counts)) == [(0, 3, 0, 0, 0)]
    assert collect_sorted_tuples(score_texts(docs.limit(0), counts)) == []


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_text(
    spark, sample_dir
):
    rows = collect_rows(document_likelihoods(spark, sample_dir))
    gains = [(row.pop("score") - row["base_score"]) * row["held_out"] for row in rows]
    assert_same_rows(rows, expected_rows("unigram_likelihoods", sample_dir))
    assert sum(gains) > 0
