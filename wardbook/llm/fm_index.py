"""An FM-index over integer symbols (Ferragina and Manzini, 2000). All operations are vectorized."""

from __future__ import annotations

import numpy as np

from wardbook.llm.arrays import lengths_to_offsets, run_offsets


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<i8")
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._words.view(np.uint64))
        )
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] >> (positions & 63) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & ~(-1 << (positions & 63))
        )


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix): one bit vector per level, with all left children first."""

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range(max_symbol.bit_length())):
            is_right = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_offsets = run_offsets(symbols)[:-1]
        self._leaf_starts = np.zeros(max_symbol + 1, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for shift, level in self._levels:
            positions = _to_child_positions(level, positions, symbols >> shift & 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            is_right = level.at(positions)
            symbols = symbols << 1 | is_right
            positions = _to_child_positions(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """An FM-index of a sequence terminated by a unique 0 sentinel. A row is an index into the suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        suffixes = suffix_array(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._first_rows = lengths_to_offsets(np.bincount(symbols))
        is_sampled = suffixes % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase ``symbols[end - length:end]``.

        Uses backward search, stopping at each phrase's first mismatch. Negative symbols never match.
        """
        last_symbols = symbols[ends - 1]
        low = np.where(last_symbols >= 0, self._first_rows[last_symbols], 0)
        high = np.where(last_symbols >= 0, self._first_rows[last_symbols + 1], 0)
        active, matched_length = np.arange(len(ends)), 1
        while len(
            active := active[
                (low[active] < high[active]) & (lengths[active] > matched_length)
            ]
        ):
            matched_length += 1
            symbol = symbols[ends[active] - matched_length]
            is_unknown = symbol < 0
            high[active[is_unknown]] = low[active[is_unknown]]
            active = active[~is_unknown]
            symbol = symbol[~is_unknown]
            for bound in (low, high):
                bound[active] = self._first_rows[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        sort_idx = np.argsort(keys)
        suffixes[rows] = sorted_suffixes = suffixes[rows[sort_idx]]
        group_offsets = run_offsets(keys[sort_idx])
        group_sizes = np.diff(group_offsets)
        ranks[sorted_suffixes] = np.repeat(rows[group_offsets[:-1]], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        rows = rows[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        keys = ranks[sorted_suffixes] * size + ranks[sorted_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes


def _to_child_positions(
    level: BitVector, positions: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(is_right, level.zeros + ones, positions - ones)
