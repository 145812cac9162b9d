import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aforo.llm.arrays import to_list_array, lengths_to_offsets
from aforo.llm.automaton import NONE, START_STATE, Merge, MergeAutomaton
from aforo.llm.tokenization import (
    TOKENIZER_FILE,
    Codec,
    decode_ids,
    encode_texts,
    load_codec,
    round_trip,
)
from tests.llm.corpus import SYLLABLES, make_edge_case_documents, generate_prose
from tests.support import create_df, collect_rows, collect_sorted_tuples

BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def random_merges(seed: int) -> list[Merge]:
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 12:
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    return merges


def apply_merges_sequentially(symbols: tuple, merges: list[Merge]) -> list[int]:
    tokens = list(symbols)
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(tokens))):
            index = pairs.index((left, right))
            tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_encoding_and_acceptance_match_sequential_merges(seed, monkeypatch):
    monkeypatch.setattr("aforo.llm.automaton._STRETCH", seed + 2)
    merges = random_merges(seed)
    automaton = MergeAutomaton([0, 1], merges)
    words = [word for length in range(10) for word in product((0, 1), repeat=length)]
    encoded = automaton.encode(
        np.array(sum(words, ())), lengths_to_offsets([len(word) for word in words])
    )
    assert to_list_array(*encoded).to_pylist() == [
        apply_merges_sequentially(word, merges) for word in words
    ]

    vocab = [(0,), (1,)]
    for left, right, _ in merges:
        vocab.append(vocab[left] + vocab[right])
    pairs = list(product(range(len(vocab)), repeat=2))
    left_ids, right_ids = np.array(pairs).T
    states = automaton.step(START_STATE, left_ids)
    accepted = (states != NONE) & (automaton.step(states, right_ids) != NONE)
    merged = (apply_merges_sequentially(vocab[a] + vocab[b], merges) for a, b in pairs)
    assert accepted.tolist() == [
        tuple(tokens) == pair for tokens, pair in zip(merged, pairs)
    ]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, BYTE_LEVEL_FILE])
def path(request: pytest.FixtureRequest) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path: str) -> Codec:
    return load_codec(path)


@pytest.fixture(scope="module")
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def assert_matches_library(codec, library, texts: list[str]) -> None:
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    ids = to_list_array(*codec.encoder.encode(pa.array(texts)))
    assert ids.to_pylist() == expected
    decoded = library.decode_batch(expected, skip_special_tokens=False)
    assert codec.decoder.decode(ids).to_pylist() == decoded


def test_codec_matches_library_on_edge_case_texts(codec, library):
    texts = [
        "It's THEY'LL !'s ''t 1234 ½ x²",
        "a<|endoftext|>́b<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
        "a\x1cb\x85c d​e　́f᠎g﻿",
        "ΟΔΟΣ İstanbul ǅ ﬁ Å 한국어 한 日本語",
        *("a" * 300_001, "b" + "a" * 20_000, "the" * 5000, "-" * 4097),
        "".join(random.Random(1).choices("theinr", k=300_000)),
        *(generate_prose(random.Random(1), 20, language) for language in SYLLABLES),
    ]
    assert_matches_library(codec, library, texts)


def test_codec_matches_library_across_unicode_ranges(codec, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 29),
        *range(0xE000, 0x34000, 13),
    ]
    assert_matches_library(
        codec, library, [f"a{chr(point)}1{chr(point)}" for point in code_points]
    )


def test_codec_matches_library_on_random_strings(codec, library):
    rng = random.Random(2)
    alphabet = (
        "aAsStrevmld'’.!=<1½ Σςİẞé\u0301\u0338\u0b47\u0b3e\u1100\u1161\u11a8가か\u3099"
    )
    texts = ["".join(rng.choices(alphabet, k=4)) for _ in range(20_000)]
    assert_matches_library(codec, library, texts)


def test_codec_matches_library_on_edge_case_rows(spark, codec, library):
    docs = make_edge_case_documents(spark, "ids", "decoded").selectExpr(
        "*", "text AS original"
    )
    rows = collect_rows(decode_ids(encode_texts(docs, codec), codec))
    assert len(rows) == docs.count() and collect_rows(round_trip(docs, codec)) == rows
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["original"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)
    assert collect_rows(decode_ids(encode_texts(docs.limit(0), codec), codec)) == []


def test_codec_matches_library_on_whitespace_and_special_tokens(codec, library):
    rng = random.Random(3)
    parts = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000aà1!",
        "'s",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(20_000)]
    assert_matches_library(codec, library, texts)


def test_decoder_matches_library_on_random_ids(codec, library):
    rng = random.Random(4)
    id_lists = [rng.choices(range(rng.choice([256, 49_000])), k=6) for _ in range(5000)]
    decoded = library.decode_batch(id_lists, skip_special_tokens=False)
    assert codec.decoder.decode(pa.array(id_lists)).to_pylist() == decoded


def test_byte_level_round_trip_is_lossless(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "text", "coalesce(text, '') AS original"
    )
    round_trip_df = round_trip(docs, load_codec(tokenizer_path(BYTE_LEVEL_FILE)))
    assert round_trip_df.filter("decoded = original").count() == docs.count()


def test_null_and_unknown_ids_are_skipped(spark, codec, library):
    df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([0, None, -1, 10**6, 1],)]
    )
    assert collect_sorted_tuples(decode_ids(df, codec), "decoded") == [
        ("",),
        ("",),
        (library.decode([0, 1]),),
    ]


def test_rejects_unsupported_components_and_out_of_order_merges():
    config = json.loads(
        Path(tokenizer_path(BYTE_LEVEL_FILE)).read_text(encoding="utf-8")
    )
    for component, component_type in {
        "decoder": "Fuse",
        "normalizer": "NFC",
        "pre_tokenizer": "Digits",
    }.items():
        with pytest.raises(ValueError):
            Codec(config | {component: {"type": component_type}})
    with pytest.raises(ValueError, match="before it is made"):
        MergeAutomaton([0, 1], [Merge(0, 3, 2), Merge(0, 1, 3)])
