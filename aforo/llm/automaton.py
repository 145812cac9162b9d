"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The
construction starts from a single state with a self-loop for each base symbol, then applies two
steps for each merge ``(left, right)``, in merge order:

1. Add a shortcut transition, labelled with the merged token, for every path ``left right``.
2. Redirect ``left`` transitions to a copy of their target state that has no ``right`` transition.

Transitions with the same label share a target state, and the transition table is dense. It is
therefore stored as one target state per label, plus the ranges of labels missing from each state.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd

from aforo.llm.arrays import segment_positions

START_STATE = 0
NONE = -1

_STRETCH = 256


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


class MergeAutomaton:
    def __init__(self, symbols: Iterable[int], merges: Sequence[Merge]):
        """Build the DFA from the base ``symbols`` and ``merges``, highest priority first."""
        _validate_merge_order(merges)
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        self._size = max([*token_symbols, *map(max, merges)]) + 1
        columns, range_ends = _order_labels(self._size, merges)
        targets = dict.fromkeys(token_symbols, START_STATE)
        gaps = [array("q")]
        for (left, right, merged), range_end in zip(merges, range_ends):
            if left not in targets or right not in targets:
                continue
            state_gaps = gaps[targets[left]]
            if bisect_right(state_gaps, columns[right]) % 2 == 0:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                targets[merged] = targets[right]
                targets[left] = len(gaps)
                gaps.append(_add_range(state_gaps, columns[right], range_end))

        self._column = np.array(columns)
        self._target = np.array(
            [targets.get(token, NONE) for token in range(self._size)]
        )
        reachable_states = sorted(set(targets.values()))
        self._gaps = np.concatenate(
            [np.array(gaps[state]) + state * self._size for state in reachable_states]
        )
        self._labels = _LabelTrie(token_symbols, self._size)

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or NONE if there is no transition."""
        cells = states * self._size + self._column[tokens]
        # Search in ascending order to improve CPU cache locality.
        order = np.argsort(cells)
        next_states = self._target[tokens]
        in_gap = np.searchsorted(self._gaps, cells[order], "right") & 1
        next_states[order[in_gap == 1]] = NONE
        return next_states

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word along its unique DFA path and return the tokens and their offsets.

        Very long words are split into chunks that are processed together. Split points are token
        boundaries from a trial pass, and are discarded if no DFA transition crosses them.
        """
        positions = segment_positions(offsets)
        splits = np.flatnonzero((positions > 0) & (positions % _STRETCH == 0))
        if len(splits):
            boundaries = np.flatnonzero(
                self._walk(symbols, np.union1d(offsets, splits))[0] != NONE
            )
            splits = boundaries[np.searchsorted(boundaries, splits - _STRETCH // 2)]
        for attempt in count():
            token_by_start, token_by_end = self._walk(
                symbols, np.sort(np.append(offsets, splits))
            )
            is_invalid = (
                self.step(
                    self._target[token_by_end[splits - 1]], token_by_start[splits]
                )
                == NONE
            )
            if not is_invalid.any():
                starts = np.flatnonzero(token_by_start != NONE)
                return token_by_start[starts].astype(np.int32), np.searchsorted(
                    starts, offsets
                )
            # In periodic text one invalid split misaligns the next, so drop more on each retry.
            split_ids = np.arange(len(splits))
            last_invalid = np.maximum.accumulate(
                np.where(is_invalid, split_ids, -np.inf)
            )
            splits = splits[split_ids - last_invalid >= 4**attempt]

    def _walk(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token starting at each position (or NONE) and the last one seen ending there.

        All words advance in lockstep, trying longer labels first and backtracking at dead ends. A
        prefix matches at most one path, so no position is entered twice and the number of
        transitions is linear in the word length.
        """
        trie = self._labels
        longest_match = trie.longest_from(symbols, offsets)
        states = np.full(len(symbols), START_STATE)
        token_by_start, token_by_end = np.full((2, len(symbols)), NONE)
        word_ids = np.flatnonzero(np.diff(offsets))
        positions = offsets[word_ids]
        ends = offsets[word_ids + 1]
        candidates = longest_match[positions]
        while len(positions):
            next_states = self.step(states[positions], candidates)
            matched = np.flatnonzero(next_states != NONE)
            matched_tokens = candidates[matched]
            candidates = trie.shorter[candidates]
            token_by_start[positions[matched]] = matched_tokens
            positions[matched] += trie.length[matched_tokens]
            token_by_end[positions[matched] - 1] = matched_tokens

            active = positions < ends
            advanced = matched[active[matched]]
            states[positions[advanced]] = next_states[advanced]
            candidates[advanced] = longest_match[positions[advanced]]
            positions = positions[active]
            ends = ends[active]
            candidates = candidates[active]
            while len(exhausted := np.flatnonzero(candidates == NONE)):
                prev_tokens = token_by_end[positions[exhausted] - 1]
                positions[exhausted] -= trie.length[prev_tokens]
                token_by_start[positions[exhausted]] = NONE
                candidates[exhausted] = trie.shorter[prev_tokens]
        return token_by_start, token_by_end


class _LabelTrie:
    """A trie for longest-prefix matching. ``shorter`` maps each label to the next-longest match."""

    def __init__(self, token_symbols: dict[int, tuple[int, ...]], size: int):
        self._width = size + 1
        self.length = np.zeros(size, int)
        self.shorter = np.full(size, NONE)
        edges: dict[int, int] = {}
        # The longest label on the path to each node. Edge i leads to node i + 1.
        longest = [NONE]
        for token, sequence in sorted(
            token_symbols.items(), key=lambda entry: len(entry[1])
        ):
            node = 0
            for symbol in sequence:
                parent = node
                node = edges.setdefault(node * self._width + symbol, len(longest))
                if node == len(longest):
                    longest.append(longest[parent])
            self.length[token], self.shorter[token] = len(sequence), longest[node]
            longest[node] = token
        self._edges = pd.Index(list(edges))
        self._longest = np.array(longest)

    def longest_from(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest label starting at each position, without crossing word boundaries."""
        sentinel = self._width - 1
        delimited = np.insert(symbols.astype(int), offsets[1:], sentinel)
        deepest_nodes = np.zeros(len(delimited), int)
        starts = positions = np.flatnonzero(delimited != sentinel)
        nodes, depth = deepest_nodes[starts], 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes * self._width + delimited[starts + depth])
                + 1
            )
            active = np.flatnonzero(nodes)
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
            deepest_nodes[starts] = nodes
        if not deepest_nodes[positions].all():
            raise ValueError(
                "A word holds a symbol that is not in the automaton's alphabet"
            )
        return self._longest[deepest_nodes[positions]]


def _validate_merge_order(merges: Sequence[Merge]) -> None:
    seen_tokens = set()
    for merge in merges:
        if merge.merged in seen_tokens:
            raise ValueError(
                f"Token {merge.merged} is made twice, or used before it is made"
            )
        seen_tokens.update(merge)


def _order_labels(size: int, merges: Sequence[Merge]) -> tuple[list[int], list[int]]:
    """Return each token's transition table column and the end of the range each merge removes.

    Removing a state's ``right`` transition also excludes every shortcut that later merges build
    on it. Each token is therefore followed by the tokens that extend it to the right, latest
    first, so the removed columns form one contiguous range.
    """
    subtree_sizes = [1] * size
    distances, widths = [], []
    for left, right, merged in reversed(merges):
        distances.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])

    columns, next_column = [0] * size, 0
    for token in sorted(set(range(size)) - {merge.merged for merge in merges}):
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    for merge, distance in zip(merges, reversed(distances)):
        columns[merge.merged] = columns[merge.left] + distance
    return columns, [
        columns[merge.right] + width for merge, width in zip(merges, reversed(widths))
    ]


def _add_range(endpoints: array, start: int, end: int) -> array:
    """Merge ``[start, end)`` into disjoint ranges stored as alternating start and end points."""
    low = bisect_left(endpoints, start)
    high = bisect_right(endpoints, end)
    new_endpoints = [
        endpoint for endpoint, index in ((start, low), (end, high)) if index % 2 == 0
    ]
    return endpoints[:low] + array("q", new_endpoints) + endpoints[high:]
