import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from aforo.llm.line_features import FEATURES, extract_line_features
from aforo.llm.quality import (
    document_quality,
    fit_quality_model,
    filter_by_quality,
    score_lines,
    score_quality,
)
from aforo.llm.random_field import ChainField
from aforo.llm.tables import read_corpus_table
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose
from tests.support import data_folder, create_df, collect_rows, collect_sorted_tuples

BOUNDS = np.array([0, 4, 4, 5, 8])
LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random, n_lines: int = 4) -> str:
    """Generate synthetic prose, then corrupt it by uppercasing it and inserting symbols."""
    return (
        generate_prose(rng, n_lines)
        .upper()
        .replace(" ", rng.choice(["!! ", "$$$ ", " | "]))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng) if n % 3 else generate_low_quality_text(rng)
        for n in range(150)
    ] + [None, ""]
    labels = [(n, int(n % 3 > 0)) for n in range(160)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 1),
    ]
    return fit_quality_model(
        documents(spark, texts),
        create_df(spark, LABELS_SCHEMA, labels),
        sample_size=120,
    )


@pytest.fixture
def chains() -> tuple[ChainField, np.ndarray]:
    normal = np.random.default_rng(0).standard_normal
    return ChainField(normal((2, 3)), normal(1), normal((2, 2))), normal(
        (BOUNDS[-1], 2)
    )


def enumerate_labellings(
    crf: ChainField, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    scores = labellings @ crf.evidence(features, BOUNDS)
    for position in set(range(len(features))) - set(BOUNDS):
        scores += crf.transition[labellings[:, position - 1], labellings[:, position]]
    return labellings, np.exp(scores) / np.exp(scores).sum()


def test_marginals_match_brute_force(chains):
    crf, features = chains
    labellings, probabilities = enumerate_labellings(crf, features)
    assert crf.marginals(features, BOUNDS) == pytest.approx(probabilities @ labellings)


def test_gradients_match_finite_differences(chains):
    crf, features = chains
    labellings, base_probabilities = enumerate_labellings(crf, features)
    for weight, gradient in zip(
        crf.weights, crf.gradients(features, BOUNDS, labellings[105])
    ):
        perturbation = np.random.default_rng(1).normal(0, 1e-6, weight.shape)
        weight += perturbation
        loss_delta = np.log(
            base_probabilities[105] / enumerate_labellings(crf, features)[1][105]
        )
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
        weight -= perturbation


def test_extracts_features_for_each_non_blank_line():
    features, lengths, bounds = extract_line_features(
        pa.array(["", "  Go go go.\n\n12 12 12 12 ", " "])
    )
    first, second = (dict(zip(FEATURES, row, strict=True)) for row in features)
    assert (lengths.tolist(), bounds.tolist()) == ([9, 11], [0, 0, 2, 2])
    assert (first["starts_upper"], first["ends_sentence"], first["repeated_words"]) == (
        1,
        1,
        0,
    )
    assert (second["digits"] ** 2, second["stutter"]) == pytest.approx((8 / 11, 3 / 4))


def test_lines_are_labelled_separately_and_weighted_by_length(model):
    good = generate_prose(random.Random(5), 300)
    bad = generate_low_quality_text(random.Random(6), 100)
    marginals, _, _ = model.line_scores(pa.array([f"{good}\n{bad}"]))
    assert marginals[:298].min() > 0.9 and marginals[302:].max() < 0.1
    [score] = model.score(pa.array([f"{good}\n{bad}"]))
    assert score == pytest.approx(len(good) / len(good + bad), abs=0.02)


def test_line_scores_flag_low_quality_lines_and_aggregate_to_document_score(
    spark, model
):
    text = f"{generate_prose(random.Random(5), 20)}\n\n{generate_low_quality_text(random.Random(6), 20)}"
    [row] = collect_rows(score_lines(documents(spark, [text]), model))
    scores = {line["line"]: line["score"] for line in row["line_scores"]}
    assert (
        sorted(scores) == [*range(20), *range(21, 41)]
        and scores[5] > 0.9 > 0.1 > scores[35]
    )

    docs = make_edge_case_documents(spark, "line_scores")
    for row in collect_rows(score_quality(score_lines(docs, model), model)):
        weighted_sum = sum(line["score"] * line["bytes"] for line in row["line_scores"])
        total_bytes = sum(line["bytes"] for line in row["line_scores"])
        assert row["score"] == pytest.approx(weighted_sum / max(total_bytes, 1))


def test_predicts_held_out_labels(spark):
    data_dir = data_folder("sf0.01")
    labels = read_corpus_table(spark, data_dir, "labels")
    rows = collect_rows(
        document_quality(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    assert len(rows) > 100
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) > 0.97


def test_scores_edge_case_rows_and_filters_out_blank_text(spark, model):
    docs = make_edge_case_documents(spark, "score", "predicted")
    rows = collect_sorted_tuples(
        score_quality(docs, model), "doc_id", "score", "predicted"
    )
    assert len(rows) == docs.count() and rows[1:4] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, predicted in rows if predicted
    ]
    assert collect_rows(score_quality(docs.limit(0), model)) == []


def test_model_fitted_without_labels_returns_neutral_scores(spark):
    docs = documents(spark, ["Some text.", None])
    empty_model = fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_tuples(
        score_quality(docs, empty_model), "doc_id", "score"
    ) == [(0, 0.5), (1, 0)]
