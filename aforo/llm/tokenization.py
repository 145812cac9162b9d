"""Byte-pair encoding and decoding of DataFrames using a compiled tokenization automaton.

The merges are compiled once and broadcast; their size is fixed by the tokenizer file. Tasks encode
each distinct word in a batch once and map its ids back to every occurrence with vectorized
operations. No shuffle is needed.
"""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.arrays import to_list_array, from_list_array, text_bytes
from aforo.llm.automaton import Merge, MergeAutomaton
from aforo.llm.batches import add_columns, quoted_col, text_of
from aforo.llm.tables import read_corpus_table
from aforo.llm.word_splitting import build_word_splitter

TOKENIZER_FILE = "word_bpe_49k.json"
ENCODING_SLICE_BYTES = 8 << 20

_WORDS_PER_BATCH = 16_384
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _bytes_to_unicode() -> list[str]:
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(substitutes))
        for byte in range(256)
    ]


class Encoder:
    """Splits texts into words by the tokenizer's rules and encodes them with the automaton."""

    def __init__(self, config: dict):
        self._splitter = build_word_splitter(config)
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        alphabet = _bytes_to_unicode()
        self._inner_symbols = np.array([vocab[char] for char in alphabet])
        self._last_symbols = np.array([vocab[char + word_suffix] for char in alphabet])
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._automaton = MergeAutomaton(
            [*self._inner_symbols.tolist(), *self._last_symbols.tolist()],
            [
                Merge(vocab[left], vocab[right], vocab[left + right])
                for left, right in pairs
            ],
        )
        fixed = {
            "": [],
            **{token["content"]: [token["id"]] for token in config["added_tokens"]},
        }
        self._fixed_runs = pa.array(list(fixed))
        self._fixed_ids = pa.array(list(fixed.values()), pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts``, returning flattened token ids and per-text offsets."""
        runs = self._splitter.runs(texts.cast(pa.string()))
        num_fixed = len(self._fixed_runs)
        dict_array = pa.concat_arrays(
            [self._fixed_runs, runs.flatten()]
        ).dictionary_encode()
        words = self._splitter.words(dict_array.dictionary[num_fixed:])
        ids, offsets = self._encode_words(words.flatten())
        ids_by_run = pa.concat_arrays(
            [self._fixed_ids, to_list_array(ids, offsets[words.offsets])]
        )
        ids, offsets = from_list_array(ids_by_run.take(dict_array.indices[num_fixed:]))
        return ids, offsets[runs.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        dict_array = words.dictionary_encode()
        encoded = [self._fixed_ids[:0]]
        for start in range(0, len(dict_array.dictionary), _WORDS_PER_BATCH):
            content, offsets = text_bytes(
                dict_array.dictionary.slice(start, _WORDS_PER_BATCH)
            )
            symbols = self._inner_symbols[content]
            last_indices = offsets[1:] - 1
            symbols[last_indices] = self._last_symbols[content[last_indices]]
            encoded.append(to_list_array(*self._automaton.encode(symbols, offsets)))
        return from_list_array(pa.concat_arrays(encoded).take(dict_array.indices))


class Decoder:
    """Decodes token ids to text by looking them up in the vocabulary.

    With a byte-level decoder, the tokens' bytes are concatenated. Otherwise, tokens are joined
    with spaces, exactly as they appear in the vocabulary.
    """

    def __init__(self, config: dict):
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {added["id"]: added["content"] for added in config["added_tokens"]}
        byte_map = (
            dict(zip(_bytes_to_unicode(), range(256))) if config.get("decoder") else {}
        )
        decoded_tokens = {
            token_id: (
                bytes(map(byte_map.get, token))
                if set(token) <= byte_map.keys()
                else token
            )
            for token_id, token in tokens.items()
        }
        self._labels = pa.array(
            map(decoded_tokens.get, range(max(tokens) + 2)), pa.binary()
        )
        self._between = b"" if byte_map else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(id_lists)
        null_index = len(self._labels) - 1
        in_range = (ids >= 0) & (ids < null_index)
        tokens = self._labels.take(np.where(in_range, ids, null_index).astype(np.int32))
        if tokens.null_count:
            offsets = np.searchsorted(np.flatnonzero(tokens.is_valid()), offsets)
            tokens = tokens.drop_null()
        joined = pc.binary_join(to_list_array(tokens, offsets), self._between)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )


class Codec:
    """An encoder and decoder compiled from a ``tokenizers`` JSON file.

    Only plain byte-level BPE over words is supported; any other tokenizer is rejected. Whitespace
    may be dropped or preserved. If it is preserved, byte-level decoding is lossless.
    """

    def __init__(self, config: dict):
        model = config["model"]
        model_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        token_flags = ("single_word", "normalized", "lstrip", "rstrip")
        decoder = config.get("decoder")
        unsupported = [
            *(name for name in model_options if model.get(name)),
            *(
                name
                for name in token_flags
                if any(t[name] for t in config["added_tokens"])
            ),
            *(["decoder"] if decoder and decoder["type"] != "ByteLevel" else []),
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Unsupported tokenizer: {', '.join([model['type'], *unsupported])}"
            )
        self.encoder = Encoder(config)
        self.decoder = Decoder(config)


def load_codec(path: str | None = None) -> Codec:
    """Load and compile a tokenizer file, by default ``$TOKENIZER_DIR/word_bpe_49k.json``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return _compile_codec(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def _compile_codec(content: str) -> Codec:
    return Codec(json.loads(content))


def encode_texts(docs: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` with ``ids``, matching ``tokenizers`` without adding special tokens.

    Null, empty or blank texts produce no ids, and long texts are never truncated. Special tokens
    that appear in a text are encoded as their ids. All rows are kept, and any existing ``ids``
    column is overwritten.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(codec.encoder)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*encoder.value.encode(texts))]

    return add_columns(
        docs,
        text_of(text_col),
        "ids array<int>",
        encode_batch,
        [text_col],
        ENCODING_SLICE_BYTES,
    )


def decode_ids(rows: DataFrame, codec: Codec, ids_col: str = "ids") -> DataFrame:
    """Decode ``ids_col``, including special tokens, adding or overwriting the ``decoded`` column.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Invalid
    UTF-8, such as from a list truncated mid-character, is replaced with U+FFFD.
    """
    decoder = rows.sparkSession.sparkContext.broadcast(codec.decoder)
    return add_columns(
        rows,
        quoted_col(ids_col),
        "decoded string",
        lambda id_lists: [decoder.value.decode(id_lists)],
    )


def round_trip(docs: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` to use one Python worker instead of two."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        id_lists = to_list_array(*broadcast_codec.value.encoder.encode(texts))
        return [id_lists, broadcast_codec.value.decoder.decode(id_lists)]

    schema = "ids array<int>, decoded string"
    return add_columns(
        docs,
        text_of(text_col),
        schema,
        round_trip_batch,
        [text_col],
        ENCODING_SLICE_BYTES,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document and return checksums for comparing tokenizations.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (the hash of the space-separated ids) and
    ``decoded_sha256``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, load_codec(tokenizer)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
