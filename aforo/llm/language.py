"""Language identification using a bidirectional recurrent network over UTF-8 bytes.

The network is trained on a bounded sample and shipped to executors in the task closure. It
classifies every byte, and a document's probabilities are the mean over its bytes. Inference does
not require a shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.arrays import (
    lengths_to_offsets,
    segment_positions,
    segment_sums,
    text_bytes,
)
from aforo.llm.batches import add_columns, filter_rows, quoted_col, text_of
from aforo.llm.optimizer import run_adam
from aforo.llm.recurrent import PADDING, ByteNetwork
from aforo.llm.tables import in_fold, read_corpus_table
from aforo.sinks.scratch import discard, materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 512
_EXCERPT_BYTES = 64
_EXCERPTS_PER_STEP = 64
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean per-byte probabilities with shape ``[text, language]``; 0 for empty texts.

        Texts are split into consecutive windows, so long texts do not increase the sequence length.
        """
        content, offsets = text_bytes(texts)
        windows, window_offsets = _split_into_windows(content, offsets, _WINDOW_BYTES)
        sums = np.zeros((len(windows), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            sums[batch] = self.network.label(windows[batch].T).sum(axis=0).T
        return (
            segment_sums(sums, window_offsets)
            / np.maximum(np.diff(offsets), 1)[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language and its probability for each text."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        probs = self.probabilities(texts)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        language_idx = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
        score = np.where(has_letter, probs.max(axis=1).clip(0, 1), 0.0)
        return pa.array([*self.languages, UNDETERMINED]).take(language_idx), score


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_size: int = 16_000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on up to ``sample_size`` documents, using one excerpt per document.

    The sample is stratified evenly by language and covers every language. Duplicate texts count
    once. Documents and excerpts are selected by text hash, so the model is independent of IDs and
    partitioning. Rows with a null language or no letters are ignored. If no rows remain, the
    returned model has no languages.
    """
    rows = labelled_df.select(
        text_of(text).alias("text"),
        quoted_col(language).cast("string").alias("language"),
    )
    valid_df = rows.filter(F.col("language").isNotNull() & F.col("text").rlike(_LETTER))
    sample = _sample_excerpts(valid_df, sample_size, seed)
    languages, labels = np.unique([name for name, _ in sample], return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(units, len(languages), rng)
    if len(languages) > 1:
        excerpts = pa.array([bytes(excerpt) for _, excerpt in sample])
        windows, _ = _split_into_windows(*text_bytes(excerpts), _EXCERPT_BYTES)
        balanced_probs = 1 / (np.bincount(labels)[labels] * len(languages))

        def compute_gradients() -> tuple[np.ndarray, ...]:
            batch_idx = rng.choice(len(labels), _EXCERPTS_PER_STEP, p=balanced_probs)
            return network.gradients(
                _randomly_truncate_windows(windows[batch_idx], rng).T, labels[batch_idx]
            )

        run_adam(network.weights, compute_gradients, steps, _LEARNING_RATE)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` column and its probability, ``score``.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken by language name. All rows are preserved, including duplicates.
    """
    return add_columns(
        docs, text_of(text), "lang_pred string, score double", model.predict
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text: str = "text",
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages; requesting any other raises
    ``ValueError``. Null texts and texts with no letters are dropped, and the remaining rows are
    unchanged. If the model has no languages, no rows are filtered out.
    """
    allowed = sorted(model.languages if languages is None else languages)
    if unknown := [name for name in allowed if name not in model.languages]:
        raise ValueError(f"The model was not fitted on {', '.join(unknown)}")
    if not model.languages:
        return docs

    def matches_language(texts: pa.Array) -> np.ndarray:
        predicted, score = model.predict(texts)
        return (
            np.isin(predicted.to_pylist(), allowed) & (score > 0) & (score >= min_score)
        )

    return filter_rows(docs, text_of(text), matches_language)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training.

    Columns: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_language_model(docs.filter(~held_out))
    texts_df = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(texts_df, model).drop("text")


def _sample_excerpts(rows: DataFrame, size: int, seed: int) -> list[tuple[str, bytes]]:
    """Return a sample of ``(language, excerpt)`` pairs, stratified by language.

    Texts are scanned once, and only a hash and an excerpt of each are shuffled.
    """
    sample_key = F.pmod(F.xxhash64("text", F.lit(seed)), 2**52) / 2**52
    num_starts = F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1))
    start = F.pmod(F.hash("text", F.lit(seed)), num_starts) + 1
    excerpt = F.substring(F.col("text").cast("binary"), start, _EXCERPT_BYTES)
    candidates_df = materialize(
        rows.select(
            "language", sample_key.alias("lot"), excerpt.alias("excerpt")
        ).distinct()
    )
    try:
        language_stats = (
            candidates_df.groupBy("language")
            .agg(F.count("*"), F.min("lot"))
            .take(size + 1)
        )
        if len(language_stats) > size:
            raise ValueError(
                f"A sample of {size} documents cannot cover so many languages"
            )
        if not language_stats:
            return []
        stats_df = rows.sparkSession.createDataFrame(
            pa.table(
                list(map(list, zip(*language_stats))), ["language", "texts", "lowest"]
            )
        )
        # Approximate each text's zero-based rank within its language, ordered by sample key.
        ranked_df = candidates_df.join(F.broadcast(stats_df), "language").selectExpr(
            "(lot - lowest) * texts AS rank", "language", "excerpt"
        )
        sample_df = ranked_df.filter(
            F.col("rank") < size / len(language_stats)
        ).orderBy(*ranked_df.columns)
        return [(row.language, row.excerpt) for row in sample_df.take(size)]
    finally:
        discard(candidates_df)


def _split_into_windows(
    content: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded ``[window, time]`` windows and per-text offsets; each text starts a window."""
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // width))
    remaining = np.repeat(lengths, np.diff(window_offsets)) - width * segment_positions(
        window_offsets
    )
    windows = np.full((len(remaining), width), PADDING, np.int16)
    windows[np.arange(width) < remaining[:, None]] = content
    return windows, window_offsets


def _randomly_truncate_windows(
    windows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Truncate about a quarter of the windows so the network also learns from short inputs."""
    count, width = windows.shape
    return np.where(
        np.arange(width) < rng.integers(4, 4 * width, (count, 1)), windows, PADDING
    )
