import random

from aforo.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_sentence,
    track_materialized_sizes,
    generate_word,
)
from tests.support import settings, collect_sorted_tuples


def test_drops_template_lines_regardless_of_variable_fields(spark, either_size):
    rng = random.Random(1)
    texts, expected = [], []
    for n in range(60):
        # Synthetic boilerplate, mixed with prose that maps to the same tree leaf as some of it.
        day = rng.choice(["Monday", "Friday", "Sunday"])
        forum = rng.choice(["News", "Help"])
        body_lines = [
            generate_sentence(rng),
            "",
            f"  Posted by {generate_sentence(rng, 8)}\r",
            f"{n} {n * n} {n**3} km",
        ]
        lines = [
            f"Posted by {generate_word(rng)} on {day} in the {forum} discussion forum",
            *body_lines[:2],
            f"{n} readers liked this on 2024-01-{n}",
            *body_lines[2:],
            " Share\tthis " if n % 2 else "Share this",
        ]
        texts.append("\n".join(lines))
        expected.append((n, "\n".join(body_lines), 3))
    assert (
        collect_sorted_tuples(drop_recurring_lines(documents(spark, texts))) == expected
    )
    assert collect_sorted_tuples(find_recurring_templates(documents(spark, texts))) == [
        ("<*> readers liked this on <*>", 60),
        ("Posted by <*> on <*> in the <*> discussion forum", 60),
        ("Share this", 60),
    ]


def test_template_frequency_counts_only_distinct_texts(spark):
    texts = [
        *(f"in three\n{suffix}" for suffix in "abc"),
        *(f"in two\nin two\nin two\n{suffix}" for suffix in "de"),
        *["in copies"] * 5,
        f"{LONG_TEXT}\nin three",
    ]
    cleaned_df = drop_recurring_lines(
        documents(spark, texts), TemplateTree(min_documents=3)
    )
    assert [row[1] for row in collect_sorted_tuples(cleaned_df)] == [
        *"abc",
        *texts[3:-1],
        LONG_TEXT,
    ]


def test_optionally_keeps_template_in_first_text_and_its_duplicates(spark):
    texts = ["Log in\na", "Log in\nb", "Log in", "Log in\na", "c\nLog in\nLog in"]
    cleaned_df = drop_recurring_lines(
        documents(spark, texts), TemplateTree(min_documents=2), True
    )
    expected = [("Log in\na", 0), ("b", 1), ("", 1), ("Log in\na", 0), ("c", 2)]
    assert [row[1:] for row in collect_sorted_tuples(cleaned_df)] == expected


def test_min_document_frequency_is_two_for_passages_and_five_for_short_lines(
    spark, either_size
):
    rng = random.Random(3)
    passage, prefix, ten_words, nine_words = (
        generate_sentence(rng, n_words) for n_words in (60, 30, 10, 9)
    )
    bodies = [generate_sentence(rng) for _ in range(12)]
    footers = [
        passage,
        passage,
        f"{prefix} ka",
        f"{prefix} ki",
        ten_words,
        ten_words,
        ten_words,
        *[nine_words] * 4,
    ]
    texts = [
        *(f"{text}\n{line}" for text, line in zip(bodies, footers)),
        bodies[11],
        bodies[11],
    ]
    cleaned_df = drop_recurring_lines(documents(spark, texts))
    assert [row[1] for row in collect_sorted_tuples(cleaned_df)] == [
        *bodies[:7],
        *texts[7:],
    ]
    templates_df = find_recurring_templates(documents(spark, texts))
    assert dict(collect_sorted_tuples(templates_df)) == {
        passage: 2,
        f"{prefix} <*>": 2,
        ten_words: 3,
    }


def test_partial_overlap_is_kept_and_does_not_mask_repeated_passage(spark):
    repeated = "a b c d e f g h i j"
    partial_match = "a b c d e f w x y z"
    texts = [f"{repeated}\none", f"{repeated}\ntwo", partial_match]
    cleaned_df = drop_recurring_lines(documents(spark, texts))
    assert [row[1] for row in collect_sorted_tuples(cleaned_df)] == [
        "one",
        "two",
        partial_match,
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = make_edge_case_documents(
        spark, "lines_dropped", "id", "_id", "_lines", "_dropped"
    )
    cleaned_df = drop_recurring_lines(docs, TemplateTree(min_documents=1))
    assert cleaned_df.columns == docs.columns
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "lines_dropped", "_lines"
    ) == [
        (None, "", 1, "old"),
        (0, None, 0, "old"),
        (1, "", 0, "old"),
        (2, " \n\t\r\n", 0, "old"),
        *((n, "", 1, "old") for n in (3, 3, 4, 5)),
        (6, "", 4000, "old"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(drop_recurring_lines(documents(spark, []))) == []


def test_materialized_tables_are_much_smaller_than_input(spark, monkeypatch):
    rng = random.Random(4)
    texts = [f"Posted by {generate_sentence(rng, 2000)}" for _ in range(100)]
    sizes = track_materialized_sizes(monkeypatch, "aforo.llm.line_templates")
    assert [
        row[1]
        for row in collect_sorted_tuples(drop_recurring_lines(documents(spark, texts)))
    ] == texts
    assert sum(sizes) < sum(map(len, texts)) / 5


def test_small_and_large_leaf_code_paths_produce_same_templates(spark, monkeypatch):
    rng = random.Random(5)
    lines = [
        " ".join(rng.choices("aaabbcdefg", k=rng.randint(1, 18))) for _ in range(1800)
    ]
    docs = documents(spark, ["\n".join(lines[n::300]) for n in range(300)])
    results = []
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for max_lines in (0, 6, len(lines)):
            monkeypatch.setattr("aforo.llm.line_templates.SMALL_LEAF_LINES", max_lines)
            results.append(
                collect_sorted_tuples(
                    find_recurring_templates(docs, TemplateTree(min_documents=3))
                )
            )
    assert any("<*>" in template for template, _ in results[0])
    assert results[0] == results[1] == results[2]
