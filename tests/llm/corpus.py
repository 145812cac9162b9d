"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import DataFrame, SparkSession

from aforo.sinks.scratch import materialize
from tests.support import create_df

SYLLABLES = {
    "ka": ["ka", "ki", "ru", "mo", "shi", "na", "to", "yu"],
    "lo": ["lö", "ben", "sch", "ver", "ung", "ä", "ge", "eit"],
    "mi": ["ми", "ра", "но", "сти", "ко", "ва", "да", "ль"],
}
LONG_TEXT = "\n".join(
    " ".join(f"w{n}x" for n in range(k, k + 50)) for k in range(0, 200_000, 50)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "x",
    "12 34 !?",
    "ΟΔΟΣ İß 😀 é \x00",
    LONG_TEXT,
]


def generate_word(rng: random.Random, language: str = "ka") -> str:
    return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))


def generate_sentence(
    rng: random.Random, num_words: int = 15, language: str = "ka"
) -> str:
    return (
        " ".join(generate_word(rng, language) for _ in range(num_words)).capitalize()
        + "."
    )


def generate_prose(rng: random.Random, num_lines: int = 4, language: str = "ka") -> str:
    return "\n".join(
        generate_sentence(rng, rng.randint(10, 30), language) for _ in range(num_lines)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_word(rng, "lo")
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def track_materialized_sizes(monkeypatch: pytest.MonkeyPatch, module: str) -> list[int]:
    """Patch ``materialize`` in ``module`` to append each table's byte size to the returned list."""
    sizes = []

    def materialize_and_record_size(df: DataFrame) -> DataFrame:
        materialized = materialize(df)
        files = (Path(unquote(urlsplit(uri).path)) for uri in materialized.inputFiles())
        sizes.append(sum(file.stat().st_size for file in files))
        return materialized

    monkeypatch.setattr(f"{module}.materialize", materialize_and_record_size)
    return sizes


def make_edge_case_documents(spark: SparkSession, *conflicting_cols: str) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS``, a duplicate and a null-id row, with extra columns set to 'old'."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    extra_cols = [*conflicting_cols, "source", "_source", "_0", "a.b"]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return create_df(
        spark, schema, [(*row, *["old"] * len(extra_cols)) for row in rows]
    )


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[tuple]:
    """Return (id, degree, lowest id in its connected component) per item by comparing all pairs."""
    degrees, roots = [0] * len(items), list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if has_edge(items[a], items[b]):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted((roots[a], roots[b]))
            if low != high:
                roots = [low if root == high else root for root in roots]
    return list(zip(range(len(items)), degrees, roots))
