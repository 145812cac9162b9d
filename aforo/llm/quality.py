"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features, its neighbours' features and its neighbours' labels.
A document's score is the expected fraction of its text in good lines. The CRF is fitted on a
bounded sample and shipped in the task closure, so scoring requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    segment_positions,
    segment_sums,
)
from aforo.llm.batches import add_columns, filter_rows, quoted_col, text_of
from aforo.llm.line_features import FEATURES, extract_line_features
from aforo.llm.optimizer import run_adam
from aforo.llm.random_field import ChainField
from aforo.llm.tables import in_fold, read_corpus_table

QUALITY_THRESHOLD = 0.5

_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    field: ChainField

    def line_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return P(good) and byte length for each non-blank line, and each text's line offsets."""
        features, lengths, offsets = extract_line_features(texts)
        return (
            self.field.marginals((features - self.centre) / self.scale, offsets),
            lengths,
            offsets,
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        probs, lengths, offsets = self.line_scores(texts)
        return segment_sums(probs * lengths, offsets) / np.maximum(
            segment_sums(lengths, offsets), 1
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    sample_size: int = 4_000,
    lines_per_document: int = 64,
    l2_penalty: float = 1.0,
    steps: int = 150,
) -> QualityModel:
    """Fit the CRF to document-level ``labels`` (1 for good, 0 for bad), joined on ``key``.

    Each line inherits its document's label. Up to ``sample_size`` documents are sampled by key
    hash, and each contributes up to ``lines_per_document`` consecutive lines from its middle.
    ``l2_penalty`` is the precision of a Gaussian prior on the weights.

    Null labels, null keys and documents with conflicting labels are ignored. Duplicate keys count
    once. With no training data, the model scores every line 0.5.
    """
    valid_labels = (
        labels.select(
            quoted_col(key).alias("key"), quoted_col(label).cast("int").alias("label")
        )
        .filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    texts = docs.select(quoted_col(key).alias("key"), text_of(text).alias("text"))
    matched_labels = valid_labels.join(
        texts.select("key").distinct(), "key", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("key"), "key").limit(sample_size)
    with_features = add_columns(
        texts.join(F.broadcast(sampled_labels), "key"),
        F.col("text"),
        "lines array<float>",
        partial(_extract_middle_line_features, lines_per_document),
        drop=["text"],
    )
    sample = (
        with_features.groupBy("key", "label")
        .agg(F.max("lines").alias("lines"))
        .toArrow()
    )
    return _fit(sample.sort_by("key"), l2_penalty, steps)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``predicted`` columns.

    ``predicted`` is 1 if the score is at least 0.5, otherwise 0. Null, empty and blank texts have
    no good lines and score 0. Texts are never truncated, and duplicate rows are preserved.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.score(texts)
        return [scores, (scores >= QUALITY_THRESHOLD).astype(np.int32)]

    return add_columns(docs, text_of(text), "score double, predicted int", score_batch)


def score_lines(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add or replace ``line_scores``, a per-line breakdown that explains the document's score.

    Each non-blank line has ``line`` (zero-based, counting blank lines), ``bytes`` and ``score``
    (the probability that it is good). Null, empty and blank texts get an empty array. All rows
    are preserved.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        probs, lengths, offsets = model.line_scores(texts)
        values = Words(texts).lines.numbers, lengths, probs
        return [
            to_list_array(
                pa.StructArray.from_arrays(values, ["line", "bytes", "score"]), offsets
            )
        ]

    added_schema = "line_scores array<struct<line: long, bytes: long, score: double>>"
    return add_columns(docs, text_of(text), added_schema, score_batch)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, unchanged."""
    return filter_rows(
        docs, text_of(text), lambda texts: model.score(texts) >= min_score
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained with one third of the documents held out.

    Columns: ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return score_quality(texts, model).drop("text")


def _extract_middle_line_features(most: int, texts: pa.Array) -> list[pa.Array]:
    features, _, offsets = extract_line_features(texts)
    line_counts = np.diff(offsets)
    sample_counts = np.minimum(line_counts, most)
    starts = offsets[:-1] + (line_counts - sample_counts) // 2
    line_idx = np.repeat(starts, sample_counts) + segment_positions(
        lengths_to_offsets(sample_counts)
    )
    return [
        to_list_array(
            features[line_idx].astype(np.float32).ravel(),
            lengths_to_offsets(sample_counts * len(FEATURES)),
        )
    ]


def _fit(sample: pa.Table, l2_penalty: float, steps: int) -> QualityModel:
    crf = ChainField.untrained(len(FEATURES))
    values, value_offsets = from_list_array(sample["lines"].combine_chunks())
    if not len(values):
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), crf)
    features = values.reshape(-1, len(FEATURES)).astype(float)
    offsets = value_offsets // len(FEATURES)
    labels = np.repeat(sample["label"].to_numpy(), np.diff(offsets))
    # Clamp the scale so that features with low variance in the sample do not dominate at inference.
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    scaled_features = (features - centre) / scale

    def compute_gradients() -> list[np.ndarray]:
        nll_gradients = crf.gradients(scaled_features, offsets, labels)
        return [
            gradient + l2_penalty * weight
            for gradient, weight in zip(nll_gradients, crf.weights)
        ]

    run_adam(crf.weights, compute_gradients, steps, _LEARNING_RATE)
    return QualityModel(centre, scale, crf)
