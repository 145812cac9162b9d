import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aforo.llm.language import fit_language_model, identify_language, filter_by_language
from aforo.llm.recurrent import PADDING, ByteNetwork
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import create_df, collect_rows, collect_sorted_tuples


def make_labelled_df(spark, seed: int, n_rows: int):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [10, 3, 1], k=n_rows)
    rows = [(generate_prose(rng, 2, lang), lang) for lang in languages]
    return create_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_df(
        spark, "text string, lang string", [(None, "xx"), ("12", "yy"), ("ka", None)]
    )
    return fit_language_model(
        make_labelled_df(spark, 1, 300).union(invalid_df), sample_size=150, steps=60
    )


def test_bptt_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(3, 2, rng, np.float64)
    windows = rng.integers(97, 100, (7, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 1] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.label(windows)[:, labels, range(4)][windows != PADDING]
        ).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-6, weight.shape)
        base_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weight -= perturbation


def test_network_is_bidirectional_and_ignores_padding():
    network = ByteNetwork.untrained(4, 3, np.random.default_rng(0))
    unpadded = network.label(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T)
    assert len({tuple(middle) for middle in unpadded[1].T}) == 3
    padded = network.label(np.array([[1, 2, 3, PADDING, PADDING]]).T)
    assert padded[:3, :, 0] == pytest.approx(unpadded[:, :, 0], abs=1e-6)
    assert not padded[3:].any()


def test_identifies_language_of_held_out_documents(spark, model):
    rows = collect_rows(identify_language(make_labelled_df(spark, 2, 200), model))
    assert model.languages == ("ka", "lo", "mi")
    assert all(
        row["lang_pred"] == row["lang"] and 0.8 < row["score"] <= 1 for row in rows
    )


def test_probabilities_are_pooled_over_entire_text(model):
    ka_text = generate_prose(random.Random(1), 300, "ka")
    lo_text = generate_prose(random.Random(2), 600, "lo")
    [pooled] = model.probabilities(pa.array([ka_text + lo_text]))
    ka_fraction = len(ka_text.encode()) / len((ka_text + lo_text).encode())
    assert pooled == pytest.approx([ka_fraction, 1 - ka_fraction, 0], abs=0.03)


def test_preserves_edge_case_rows_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    docs = make_edge_case_documents(spark, "score", "lang_pred", "_accepted")
    rows = collect_rows(identify_language(docs, model))
    assert len(rows) == docs.count()
    undetermined = {
        (row["doc_id"], row["score"]) for row in rows if row["lang_pred"] == "und"
    }
    assert undetermined == {(0, 0), (1, 0), (2, 0), (4, 0)}
    filtered_df = filter_by_language(docs, model, min_score=0)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (3,),
        (3,),
        (5,),
        (6,),
    ]
    assert collect_rows(identify_language(docs.limit(0), model)) == []


def test_filter_drops_mixed_language_text(spark, model):
    segments = [
        generate_prose(random.Random(1), 9, lang).encode()[:600] for lang in SYLLABLES
    ]
    texts = [
        b" ".join(parts).decode(errors="ignore") for parts in (segments, segments[:1])
    ]
    assert collect_sorted_tuples(
        filter_by_language(documents(spark, texts), model), "doc_id"
    ) == [(1,)]


def test_model_is_independent_of_partitioning(spark):
    docs = make_labelled_df(spark, 3, 60)
    a, b = (
        fit_language_model(docs.repartition(n), sample_size=30, steps=2) for n in (1, 5)
    )
    assert all(map(np.array_equal, a.network.weights, b.network.weights))


def test_duplicates_do_not_dominate_training_sample(spark):
    docs = make_labelled_df(spark, 4, 300)
    first_sampled_row = docs.orderBy(
        F.pmod(F.xxhash64("text", F.lit(0)), 2**52)
    ).first()
    duplicates_df = create_df(
        spark, "text string, lang string", [tuple(first_sampled_row)] * 150
    )
    model = fit_language_model(docs.union(duplicates_df), sample_size=150, steps=60)
    rows = collect_rows(identify_language(make_labelled_df(spark, 2, 100), model))
    assert all(row["lang_pred"] == row["lang"] for row in rows)


def test_model_includes_languages_with_only_duplicate_rows(spark):
    duplicate_rows = [
        (generate_prose(random.Random(seed), 2, "mi"), f"m{seed}") for seed in range(3)
    ] * 500
    docs = make_labelled_df(spark, 4, 60).union(
        create_df(spark, "text string, lang string", duplicate_rows)
    )
    model = fit_language_model(docs, sample_size=30, steps=1)
    assert model.languages == ("ka", "lo", "m0", "m1", "m2", "mi")


def test_filter_keeps_only_requested_languages(spark, model):
    docs = make_labelled_df(spark, 2, 50)
    filtered_df = filter_by_language(docs, model, languages=["lo", "mi"])
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs.filter("lang != 'ka'")
    )
    with pytest.raises(ValueError, match="xx"):
        filter_by_language(docs, model, languages=["lo", "xx"])


def test_handles_training_data_with_zero_or_one_language(spark):
    docs = documents(spark, ["ka"])
    train_df = make_labelled_df(spark, 3, 20)
    empty_model, ka_model = (
        fit_language_model(train_df.filter(f"lang = '{lang}'")) for lang in ("no", "ka")
    )
    assert collect_sorted_tuples(
        identify_language(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_sorted_tuples(
        identify_language(docs, ka_model), "lang_pred", "score"
    ) == [("ka", 1)]
    assert filter_by_language(docs, empty_model).count() == 1
