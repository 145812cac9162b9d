"""End-to-end tests that run jobs on the sample corpus and compare against independent references."""

import hashlib
import zlib

import numpy as np
import pytest

from aforo.llm.chosen_path import near_duplicate_documents
from aforo.llm.language import document_languages
from aforo.llm.packing import packed_pieces
from aforo.llm.tokenization import token_digests
from tests.support import (
    assert_same_rows,
    query_duckdb,
    expected_rows,
    collect_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in query_duckdb("FROM documents", sample_dir)}


@pytest.fixture(scope="module")
def ids(docs, library) -> dict[int, list[int]]:
    return {
        n: library.encode(row["text"], add_special_tokens=False).ids
        for n, row in docs.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates_match_sql(spark, sample_dir):
    expected = expected_rows("near_duplicate_documents", sample_dir)
    assert any(row["n_links"] for row in expected)
    assert_same_rows(
        collect_rows(near_duplicate_documents(spark, sample_dir)), expected
    )


def test_predicts_languages_of_held_out_documents(spark, sample_dir, docs):
    rows = collect_sorted_tuples(document_languages(spark, sample_dir))
    expected_split = [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(docs)]
    assert [row[:2] for row in rows] == expected_split
    assert (
        np.mean(
            [
                predicted == docs[n]["lang"]
                for n, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.95
    )


def test_token_digests_match_reference_tokenizer(spark, sample_dir, ids, library):
    assert collect_sorted_tuples(token_digests(spark, sample_dir)) == [
        (
            n,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(library.decode(token_ids, False)),
        )
        for n, token_ids in sorted(ids.items())
    ]


def test_packed_pieces_cover_all_tokens_with_low_padding_overhead(
    spark, sample_dir, ids
):
    pieces = collect_sorted_tuples(packed_pieces(spark, sample_dir))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            np.array([*ids[doc_id], 1][start : start + length], "<u4")
        )
    n_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    assert sum(piece[2] for piece in pieces) == n_tokens
    assert len({piece[5] for piece in pieces}) <= 1.005 * n_tokens / 2048 + 1
