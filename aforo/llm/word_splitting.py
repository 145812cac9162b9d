"""Pre-tokenization: split texts into words for BPE merging, following the tokenizer config.

Each text is first split into *runs* at whitespace that no word can span. Runs repeat often, so
the more expensive rules from the ``tokenizers`` library are applied only once per distinct run.
"""

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, pre_tokenizers

from aforo.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    text_bytes,
)

# Non-ASCII whitespace characters.
_UNICODE_SPACES = "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
# The pattern implied by a byte-level pre-tokenizer with ``use_regex`` enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Combining marks and Hangul Jamo compose with adjacent characters, which probing cannot detect.
_CONJOINING_JAMO = range(0x1100, 0x1200)

_INTRICATE, _LETTER, _SYMBOL, _ALONE = range(4)
_PROBE_TEMPLATE = "a{0}{0}a !{0}{0}! a{0} {0}s"
_EXPECTED_PROBE_SPLITS = {
    _LETTER: "a{0}{0}a ! {0}{0} ! a{0} {0}s",
    _SYMBOL: "a {0}{0} a !{0}{0}! a {0} {0} s",
    _ALONE: "a {0} {0} a ! {0} {0} ! a {0} {0} s",
}


def build_word_splitter(config: dict) -> "SpaceKeepingSplitter | SpaceDroppingSplitter":
    """Build the word splitter that matches a tokenizer config."""
    match config["pre_tokenizer"], config["normalizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}, None:
            return SpaceKeepingSplitter(config)
    return SpaceDroppingSplitter(config)


class SpaceKeepingSplitter:
    """Splits text losslessly, keeping each word's leading space."""

    def __init__(self, config: dict):
        self._pattern = pre_tokenizers.Split(Regex(_BYTE_LEVEL_PATTERN), "isolated")
        self._special = [token["content"].encode() for token in config["added_tokens"]]

    def runs(self, texts: pa.Array) -> pa.ListArray:
        """Split each text where whitespace begins and on both sides of special tokens."""
        content, offsets = text_bytes(texts)
        is_space = (content == 32) | (content - np.uint8(9) <= 4)
        # After any byte that could end a multi-byte space, leave the split to the regex.
        may_end_space = is_space | np.isin(
            content, [char.encode()[-1] for char in _UNICODE_SPACES]
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~may_end_space[:-1]
        is_boundary[offsets] = True
        is_boundary[self._special_edges(texts, content, offsets)] = True
        splits = np.flatnonzero(is_boundary)
        return to_list_array(
            to_binary_array(content, splits).view(pa.string()),
            splits.searchsorted(offsets),
        )

    def words(self, runs: pa.Array) -> pa.ListArray:
        """Split each run into words as UTF-8 bytes. Runs must be non-empty."""
        splits = map(self._pattern.pre_tokenize_str, runs.to_pylist())
        return pa.array(
            [[word for word, _ in run] for run in splits], pa.list_(pa.binary())
        )

    def _special_edges(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> list[int]:
        matching_rows = (
            np.flatnonzero(pc.match_substring(texts, token)) for token in self._special
        )
        longest_first = sorted(self._special, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        return [
            boundary
            for row in set().union(*matching_rows)
            for match in pattern.finditer(data.data, offsets[row], offsets[row + 1])
            for boundary in match.span()
        ]


class SpaceDroppingSplitter:
    """Splits text into normalized words, dropping the whitespace between them.

    Most characters normalize to a single character and act as a letter, a symbol or a standalone
    word. Each character is classified by probing the library when it is first seen. Runs made up
    only of these simple characters are then split using lookup tables.
    """

    def __init__(self, config: dict):
        match (config["pre_tokenizer"] or {}).get("pretokenizers"):
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self._pattern = pre_tokenizers.Split(
                    Regex(pattern), "removed", invert=True
                )
            case _:
                raise ValueError(
                    "The tokenizer must split by a pattern and spell words in bytes"
                )
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._normalizer = Tokenizer.from_str(json.dumps(config | overrides)).normalizer
        if self._by_the_rules("a b\n! ") != ["a", "b", "!"]:
            raise ValueError("The tokenizer must split at white space and drop it")
        self._special = [token["content"] for token in config["added_tokens"]]
        self._tried: dict[int, tuple[int, int]] = {}

    def runs(self, texts: pa.Array) -> pa.ListArray:
        """Split each text on whitespace, isolating special tokens. Runs may be empty."""
        spaced = pc.replace_substring_regex(texts, f"[{_UNICODE_SPACES}]", " ")
        for token in self._special:
            spaced = pc.replace_substring(spaced, token, f" {token} ")
        return pc.ascii_split_whitespace(spaced)

    def words(self, runs: pa.Array) -> pa.ListArray:
        """Split each run into normalized words as UTF-8 bytes. Runs must be non-empty."""
        text = text_bytes(runs)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
        offsets = lengths_to_offsets(pc.utf8_length(runs).to_numpy())
        classes, normalized = self._look_up(code_points)

        starts_word = np.ones(len(code_points) + 1, bool)
        starts_word[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _ALONE)
        starts_word[offsets] = True
        word_offsets = np.flatnonzero(starts_word)
        utf8 = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode() + b" ", np.uint8
        )
        char_offsets = np.flatnonzero(utf8 & 0xC0 != 0x80)
        words = to_binary_array(utf8, char_offsets[word_offsets])
        lookup_words = to_list_array(words, np.searchsorted(word_offsets, offsets))

        fallback_indices = np.unique(
            offsets.searchsorted(np.flatnonzero(classes == _INTRICATE), "right") - 1
        )
        fallback_words = [
            self._by_the_rules(run) for run in runs.take(fallback_indices).to_pylist()
        ]
        indices = np.arange(len(runs))
        indices[fallback_indices] = len(runs) + np.arange(len(fallback_indices))
        return pa.concat_arrays(
            [lookup_words, pa.array(fallback_words, lookup_words.type)]
        ).take(indices)

    def _look_up(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the character class and normalized value of each code point."""
        counts = np.bincount(code_points)
        classes = np.zeros(len(counts), np.uint8)
        normalized = np.zeros(len(counts), "<u4")
        for code_point in np.flatnonzero(counts).tolist():
            if code_point not in self._tried:
                self._tried[code_point] = self._try_out(code_point)
            classes[code_point], normalized[code_point] = self._tried[code_point]
        return classes[code_points], normalized[code_points]

    def _try_out(self, code_point: int) -> tuple[int, int]:
        char = chr(code_point)
        normalized = self._normalize(char)
        category = unicodedata.category(char)
        if len(normalized) == 1 and not (
            category.startswith(("M", "Cn")) or code_point in _CONJOINING_JAMO
        ):
            actual = " ".join(self._by_the_rules(_PROBE_TEMPLATE.format(char)))
            for char_class, expected in _EXPECTED_PROBE_SPLITS.items():
                if actual == expected.format(normalized):
                    return char_class, ord(normalized)
        return _INTRICATE, code_point

    def _normalize(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text

    def _by_the_rules(self, text: str) -> list[str]:
        return [
            word for word, _ in self._pattern.pre_tokenize_str(self._normalize(text))
        ]
