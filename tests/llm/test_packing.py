import random
from collections import defaultdict

import numpy as np
import pytest

from aforo.llm import packing
from aforo.llm.packing import BestFitPacker, Piece, assemble_sequences, pack_documents
from tests.llm.corpus import documents, make_edge_case_documents, generate_sentence
from tests.support import collect_rows, collect_sorted_tuples


def get_packed_lengths(
    packer: BestFitPacker, lengths: list[int]
) -> list[tuple[list[int], bool]]:
    pieces = (
        Piece(None, 0, length, memoryview(bytes(4 * length))) for length in lengths
    )
    return [
        ([p.length for p in window.pieces], is_open)
        for window, is_open in packer.pack(pieces)
    ]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def sequence_lengths(pieces: list[dict]) -> list[int]:
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == length_by_sequence[piece["sequence_id"]]
        assert piece["length"] == len(unpack_token_ids(piece["ids"])) > 0
        length_by_sequence[piece["sequence_id"]] += piece["length"]
    return list(length_by_sequence.values())


def test_packer_selects_best_fit_window_and_evicts_fullest():
    packed = get_packed_lengths(
        BestFitPacker(10, open_windows=2, max_padding=10), [5, 7, 2, 6, 5, 23]
    )
    closed_windows = [([7, 2], False), ([5, 5], False), ([10], False), ([10], False)]
    assert packed == [*closed_windows, ([6, 3], True)]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    packed = get_packed_lengths(
        BestFitPacker(100, open_windows=3, max_padding=2), [51] * 200
    )
    assert sum(is_open for _, is_open in packed) <= 3
    assert all(98 <= sum(lengths) <= 100 for lengths, is_open in packed if not is_open)


def test_each_token_is_packed_exactly_once_after_multiple_merges(
    spark, codec, library, monkeypatch
):
    monkeypatch.setattr(packing, "_TASKS_PER_MERGE", 2)
    rng = random.Random(1)
    texts = [
        generate_sentence(rng, int(rng.lognormvariate(3, 1)) + 1) for _ in range(400)
    ]
    packer = BestFitPacker(256, open_windows=8, max_padding=4)
    pieces = collect_rows(
        pack_documents(documents(spark, texts).repartition(4), codec, rule=packer)
    )

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_doc[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    encodings = library.encode_batch(texts, add_special_tokens=False)
    assert tokens_by_doc == {
        n: [*encoding.ids, 1] for n, encoding in enumerate(encodings)
    }
    assert all(
        piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]]) for piece in pieces
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 256 and sum(length < 252 for length in lengths) <= 1


def test_packs_all_edge_case_rows(spark, codec, library):
    docs = make_edge_case_documents(
        spark, "ids", "start", "length", "offset", "sequence_id"
    )
    pieces = collect_rows(pack_documents(docs, codec))
    texts = [text or "" for (text,) in collect_sorted_tuples(docs, "text")]
    n_tokens = sum(
        len(encoding) + 1
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    )
    assert sum(sequence_lengths(pieces)) == n_tokens
    assert [
        unpack_token_ids(piece["ids"])
        for piece in pieces
        if piece["doc_id"] in (0, 1, 2)
    ] == [[1]] * 3
    assert collect_rows(pack_documents(docs.limit(0), codec)) == []


@pytest.mark.parametrize(("words", "padding"), [(2, 0), (3, 11)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, codec, library, words, padding
):
    pieces = pack_documents(
        documents(spark, ["a " * words, ""]).coalesce(1), codec, 1, BestFitPacker(16)
    )
    [sequence] = collect_rows(assemble_sequences(pieces, 16, padding=7))
    tokens = [library.token_to_id("a</w>")] * words + [1, 1]
    assert unpack_token_ids(sequence["ids"]) == tokens + [7] * padding
