"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count ``c`` is quantized to the level ``1 + floor(log2(c))`` and stored in unary: the key is inserted once
for every level up to its own. A lookup takes one membership probe per level, until the first miss.
Errors are one-sided: a level can be overestimated, with geometrically decreasing probability, but never underestimated.
"""

from __future__ import annotations

import numpy as np

from wardbook.llm.arrays import mix64

_MAX_LEVEL = 63
# Hashing makes several copies of the keys, so insert them in batches to limit memory use.
_KEYS_PER_BATCH = 1 << 16
# All bits of an entry share one 64-bit word, so each probe needs a single memory access.
_BITS_PER_PROBE = 5
_PATTERN_BITS = 12
_PATTERN_HASHES = mix64(
    np.arange(1, 1 + (_BITS_PER_PROBE << _PATTERN_BITS), dtype=np.uint64)
).reshape(_BITS_PER_PROBE, -1)
_BIT_PATTERNS = np.bitwise_or.reduce(np.uint64(1) << (_PATTERN_HASHES & 63))
# Each level maps to the midpoint of its count range.
_COUNT_BY_LEVEL = np.array(
    [0, *[(3 * 2**level - 1) / 2 for level in range(_MAX_LEVEL)]]
)


class LogFrequencyFilter:
    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
    ) -> LogFrequencyFilter:
        """Build a filter sized for these counts. At 10 bits per entry, the false positive rate is about 2%."""
        levels = np.frexp(counts)[1]
        bloom_filter = cls(
            np.zeros(1 + int(levels.sum()) * bits_per_entry // 64, np.uint64)
        )
        for start in range(0, len(keys), _KEYS_PER_BATCH):
            bloom_filter._insert(
                keys[start : start + _KEYS_PER_BATCH],
                levels[start : start + _KEYS_PER_BATCH],
            )
        return bloom_filter

    def _insert(self, keys: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, levels.max() + 1):
            np.bitwise_or.at(self.words, *_places(keys, level, len(self.words)))
            keys = keys[levels > level]
            levels = levels[levels > level]

    def counts(self, keys: np.ndarray, spans: np.ndarray | None = None) -> np.ndarray:
        """Return the estimated count of each key, or 0 if it is absent.

        ``words`` may hold several concatenated filters. In that case ``spans`` has one column per key,
        giving the word offset and size of that key's filter.
        """
        starts, sizes = np.broadcast_to(
            [[0], [len(self.words)]] if spans is None else spans, (2, len(keys))
        )
        levels = np.zeros(len(keys), np.intp)
        active_indices = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            word_indices, masks = _places(
                keys[active_indices], level, sizes[active_indices].view(np.uint64)
            )
            active_indices = active_indices[
                self.words[starts[active_indices] + word_indices] & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return _COUNT_BY_LEVEL[levels]


def _places(
    keys: np.ndarray, level: int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask at this level, in a filter of ``num_words`` words."""
    hashes = mix64(keys + np.uint64(level << 57))
    word_indices = (hashes >> 32) * num_words >> 32
    return (
        word_indices.view(np.intp),
        _BIT_PATTERNS[(hashes & (len(_BIT_PATTERNS) - 1)).view(np.intp)],
    )
