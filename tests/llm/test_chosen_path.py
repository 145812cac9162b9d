import random

import pyarrow as pa
import pytest

from aforo.llm import linking
from aforo.llm.arrays import to_binary_array
from aforo.llm.chosen_path import (
    ChosenPathConfig,
    JaccardSimilarity,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.corpus import (
    LONG_TEXT,
    brute_force_components,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_sentence,
)
from tests.support import collect_sorted_tuples


def expected_components(
    texts: list, threshold: float = 0.8, size: int = 5
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").lower().split()
        return {
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap / (len(a) + len(b) - overlap) >= threshold

    return brute_force_components(list(map(get_shingles, texts)), is_similar)


def make_near_duplicate_texts() -> list:
    """Generate exact duplicates, a large near-threshold cluster, an edit chain and texts sharing a passage."""
    rng = random.Random(3)
    base_text = generate_sentence(rng, 120)
    passage = generate_sentence(rng, 80)
    chain = [generate_sentence(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    unique_texts = [generate_sentence(rng, rng.randint(3, 90)) for _ in range(40)]
    numbered_words = [f"n{n}" for n in range(14)]
    texts = [
        *[base_text] * 30,
        *(apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(90)),
        *(f"{passage} {generate_sentence(rng, rng.randint(5, 60))}" for _ in range(70)),
        *chain,
        *unique_texts,
        *(apply_random_edits(rng, text, 1).upper() for text in unique_texts),
        *(" ".join(numbered_words[:n]) for n in (14, 12, 10)),
        *("too short", "Too\tshort", "", "", None),
        *(LONG_TEXT[:200_000], LONG_TEXT[:190_000], LONG_TEXT[:120_000]),
    ]
    rng.shuffle(texts)
    return texts


def test_links_and_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    actual = collect_sorted_tuples(
        cluster_by_jaccard(documents(spark, texts)), "doc_id", "n_links", "class_id"
    )
    assert actual == expected_components(texts)


def test_large_buckets_are_split_and_tiled_without_missing_or_duplicate_links(
    spark, as_if_large
):
    texts = make_near_duplicate_texts()
    config = ChosenPathConfig(
        threshold=0.7, shingle_words=3, small_bucket=4, passes=2, block_items=16
    )
    clusters = cluster_by_jaccard(documents(spark, texts), config)
    assert collect_sorted_tuples(
        clusters, "doc_id", "n_links", "class_id"
    ) == expected_components(texts, 0.7, 3)


def test_core_sets_are_pairwise_linked():
    rng = random.Random(4)
    original = generate_sentence(rng, 110)
    texts = [apply_random_edits(rng, original, 1 + n % 3) for n in range(300)]
    shingle_sets = to_binary_array(*ChosenPathConfig().sets(pa.array(texts)))
    core_mask = JaccardSimilarity(0.8).core(shingle_sets, shingle_sets[:20])
    assert core_mask[::3].all() and not core_mask.all()
    assert JaccardSimilarity(0.8).links(shingle_sets.filter(core_mask)).all()


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    text = generate_sentence(random.Random(5), 60)
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{text} ', id DIV 2) AS text"
    )
    monkeypatch.setattr(
        linking, "_report", lambda *_: pytest.fail("A tile was compared")
    )
    clusters = cluster_by_jaccard(docs).groupBy("class_id", "n_links").count()
    assert collect_sorted_tuples(clusters) == [(0, 19_999, 20_000)]


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "id", "_id", "version", "class")
    duplicates_df = docs.withColumn("doc_id", docs.doc_id + 100)
    deduplicated_df = drop_near_duplicates(docs.union(duplicates_df))
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, None, 0, 1, 2, 3, 4, 5, 6, 100, 101, 102]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "_id") == [
        (doc_id, "old") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_tuples(cluster_by_jaccard(documents(spark, []))) == []


def test_run_count_increases_with_target_recall():
    assert (
        ChosenPathConfig(recall=0.5).runs()
        < ChosenPathConfig().runs()
        < ChosenPathConfig(recall=0.99999).runs()
    )
    assert ChosenPathConfig(threshold=1).runs() == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)
