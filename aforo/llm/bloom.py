"""A log-frequency Bloom filter (Talbot and Osborne, 2007) with independently built shards.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes successive levels until the first miss. Errors are one-sided: a
level is never underestimated, and the probability of overestimating it by *k* decays geometrically
in *k*.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from aforo.llm.arrays import combine_hashes, mix64

# All bits of an entry are in the same 64-bit word, so a probe costs a single memory access.
_BITS_PER_KEY = 6


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter for approximate counts, with level thresholds growing by a factor of ``base``.

    With 16 ``bits_per_entry``, the false positive rate is about 1 in 250 probes.
    """

    base: float = 1.5
    bits_per_entry: int = 16

    def __post_init__(self) -> None:
        if self.base <= 1 or self.bits_per_entry < 4:
            raise ValueError(f"Cannot store counts in {self}")

    @cached_property
    def _level_starts(self) -> np.ndarray:
        starts = [1]
        while starts[-1] < 2**53:
            starts.append(math.ceil(starts[-1] * self.base))
        return np.array(starts, float)

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build one shard as an array of 64-bit words, sized for its number of entries."""
        levels = np.searchsorted(self._level_starts, counts, "right")
        words = np.zeros(math.ceil(levels.sum() * self.bits_per_entry / 64), np.uint64)
        for level in range(levels.max(initial=0)):
            keys = keys[levels > level]
            levels = levels[levels > level]
            np.bitwise_or.at(words, *_locate_bits(keys, level, np.uint64(len(words))))
        return words

    def estimate(
        self,
        words: np.ndarray,
        keys: np.ndarray,
        shard_offsets: np.ndarray,
        shard_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate each key's count (0 if absent), given its shard's offset and size in words."""
        starts = self._level_starts
        counts = np.zeros(len(keys))
        active = np.flatnonzero(shard_sizes)
        for level, level_estimate in enumerate(np.sqrt(starts[:-1] * (starts[1:] - 1))):
            if not len(active):
                break
            word_indices, masks = _locate_bits(
                keys[active], level, shard_sizes[active].astype(np.uint64)
            )
            active = active[
                words[shard_offsets[active] + word_indices] & masks == masks
            ]
            counts[active] = level_estimate
        return counts


def _locate_bits(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask at ``level`` in a shard of ``n_words`` words."""
    entry_hashes = combine_hashes(keys, level)
    bit_hashes = mix64(entry_hashes)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << (bit_hashes & 63)
        bit_hashes >>= 6
    return ((entry_hashes >> 32) * n_words >> 32).astype(np.intp), masks
