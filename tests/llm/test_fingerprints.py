import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aforo.llm.arrays import hash_seeds
from aforo.llm.fingerprints import (
    fingerprint_hex,
    fingerprint_texts,
    estimate_similarity,
    text_signatures,
    weighted_minhash,
)
from tests.llm.corpus import (
    LONG_TEXT,
    apply_random_edits,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import create_df, collect_rows


def generalised_jaccard(first: str, second: str) -> float:
    a, b = (Counter(text.lower().split()) for text in (first, second))
    return (a & b).total() / (a | b).total()


@pytest.mark.parametrize("spread", [0.1, 0.7, 2.0])
def test_collision_rate_matches_generalised_jaccard_for_real_valued_weights(spread):
    weights_a, weights_b = np.random.default_rng(1).lognormal(0, spread, (2, 40))
    terms = np.tile(hash_seeds(40, 7), 2)
    weights = np.append(weights_a, weights_b)
    a, b = weighted_minhash(terms, weights, np.array([0, 40, 80]), 4000)
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (a == b).mean() == pytest.approx(expected, abs=0.025)


def test_signatures_are_weighted_by_term_frequency():
    a, b = text_signatures(pa.array(["a b", "a a a a A a a b"]), 4000)
    assert (a == b).mean() == pytest.approx(2 / 8, abs=0.025)


def test_signature_is_independent_of_batch():
    texts = pa.array([generate_prose(random.Random(seed)) for seed in range(20)])
    assert (text_signatures(texts, 64)[7] == text_signatures(texts[7:8], 64)[0]).all()


def test_long_text_is_not_truncated():
    a, b = text_signatures(pa.array([LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2]]), 128)
    assert 0.35 < (a == b).mean() < 0.7


def test_estimate_similarity_approximates_generalised_jaccard(spark):
    rng = random.Random(2)
    pairs = [
        (text := generate_prose(rng, 8), apply_random_edits(rng, text, n_edits))
        for n_edits in range(0, 80, 8)
    ]
    columns = {"of_a": "a", "of_b": "b"}
    fingerprinted_df = fingerprint_texts(
        create_df(spark, "a string, b string", pairs), columns, samples=1024
    )
    for row in collect_rows(
        fingerprinted_df.withColumn("near", estimate_similarity("of_a", "of_b"))
    ):
        assert row["near"] == pytest.approx(
            generalised_jaccard(row["a"], row["b"]), abs=0.06
        )


def test_fingerprints_all_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "fingerprint")
    fingerprinted_df = fingerprint_texts(docs, samples=4)
    rows = collect_rows(
        fingerprinted_df.withColumn("hex", fingerprint_hex("fingerprint"))
    )
    assert len(rows) == docs.count() and {row["a.b"] for row in rows} == {"old"}
    for row in rows:
        assert any(row["fingerprint"]) == bool((row["text"] or "").strip())
        assert row["hex"] == np.array(row["fingerprint"], ">i4").tobytes().hex()
    assert collect_rows(fingerprint_texts(docs.limit(0))) == []


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # The corrupted text is synthetic test data.
    docs = spark.sql("SELECT string(X'61FF62') AS text UNION ALL SELECT 'a\ufffdb'")
    assert fingerprint_texts(docs).select("fingerprint").distinct().count() == 1
