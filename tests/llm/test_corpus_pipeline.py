import random

import numpy as np
import pytest

import corpus_pipeline
from aforo.sinks.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    SYLLABLES,
    apply_random_edits,
    generate_prose,
    generate_sentence,
    track_materialized_sizes,
)
from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Kaki rumo shina toyu kana moto."


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    doc_rows = [(n, text, lang, None, text and len(text)) for n, text, lang in rows]
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(*row[:4], row[4] or None) for row in doc_rows]
    )
    conflicting_columns = [
        "0 AS score",
        "0 AS lines_dropped",
        "0 AS ids",
        "0 AS _accepted",
    ]
    docs.selectExpr("*", *conflicting_columns).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path, library):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    clean = {
        n: generate_prose(rng, 4, language) for n, language in enumerate(languages)
    }
    original = generate_sentence(rng, 300)
    multilingual = "\n".join(
        generate_sentence(rng, n_words, lang)
        for lang, n_words in zip(SYLLABLES, (80, 60, 40))
    )
    rows = [
        *((n, f"{text}\n{FOOTER}", languages[n]) for n, text in clean.items()),
        # Synthetic prose, deliberately corrupted.
        *(
            (n, generate_prose(rng).upper().replace(" ", "$$$ "), "ka")
            for n in range(100, 130)
        ),
        *[
            (200, None, None),
            (201, "", "ka"),
            (202, LONG_TEXT.replace("x", "X$$$"), None),
        ],
        *[
            (300, multilingual, None),
            (400, original, "ka"),
            (400, original, "ka"),
            (401, original, None),
        ],
        (402, apply_random_edits(rng, original, 2), "ka"),
    ]
    labels = [(n, int(n < 100)) for n in range(0, 130, 2)]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row["doc_id"] for row in collect_rows(docs)))
    dup_ids = [400, 400, 401, 402]
    assert ids_by_stage == [
        [*clean, 300, *dup_ids],
        [*clean, *dup_ids],
        [*clean, *dup_ids],
        [*clean, 400],
    ]
    texts = {**clean, 0: f"{clean[0]}\n{FOOTER}", 400: original}
    actual = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in collect_rows(docs)
    }
    assert actual == {n: (text, len(text)) for n, text in texts.items()}

    pieces = collect_rows(
        corpus_pipeline.pack(spark, docs, data_dir).orderBy("doc_id", "start")
    )
    encodings = library.encode_batch(list(texts.values()), add_special_tokens=False)
    packed = np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4")
    assert packed.tolist() == [
        token for encoding in encodings for token in (*encoding.ids, 1)
    ]


def test_boilerplate_removal_keeps_first_passage_and_leaves_near_duplicates_intact(
    spark, tmp_path
):
    rng = random.Random(2)
    passage = generate_sentence(rng, 60)
    original = generate_prose(rng, 12)
    bodies = [generate_prose(rng), generate_prose(rng), generate_sentence(rng, 5)]
    texts = [
        *(f"{text}\n{passage}" for text in bodies),
        original,
        apply_random_edits(rng, original, 1),
    ]
    data_dir = write_corpus(
        spark, tmp_path, [(n, text, "ka") for n, text in enumerate(texts)], []
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = materialize(corpus_pipeline.remove_boilerplate(spark, docs, data_dir))
    expected = [texts[0], *bodies[1:], *texts[3:]]
    assert {row["doc_id"]: row["text"] for row in collect_rows(docs)} == dict(
        enumerate(expected)
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs, data_dir)
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated_df)) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("rows", [[], [(None, "Alone.", None)]])
def test_pipeline_handles_empty_and_single_row_input(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert pieces.count() == len(rows)


def test_boilerplate_removal_materializes_small_fraction_of_input(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(4)
    bodies = [generate_sentence(rng, 2000) for _ in range(100)]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, f"{bodies[n]}\n{FOOTER}", "ka", None, 0) for n in range(100)],
    )
    sizes = track_materialized_sizes(monkeypatch, "aforo.llm.line_templates")
    cleaned = collect_rows(
        corpus_pipeline.remove_boilerplate(spark, docs, str(tmp_path))
    )
    expected = [f"{bodies[0]}\n{FOOTER}", *bodies[1:]]
    assert {row["doc_id"]: row["text"] for row in cleaned} == dict(enumerate(expected))
    assert sum(sizes) < sum(map(len, bodies)) / 5
