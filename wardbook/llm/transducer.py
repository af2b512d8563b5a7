"""Byte-pair merging as a left-to-right transducer (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

Unread input can change earlier tokens only through a chain of merges of increasing rank, each reaching
one token further back. The longest such chain in the merge list bounds the required lookahead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat

Merge = tuple[int, int, int]


class MergeTransducer:
    """Applies BPE ``merges``, given as (left, right, merged) token ids, in priority order."""

    def __init__(self, merges: Sequence[Merge]) -> None:
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._lengths = _token_lengths(merges)
        self.lookahead = _compute_lookahead(merges, self._lengths)
        self._capacity = 2 * (self.lookahead + max(self._lengths.values(), default=1))

    def tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokenize one word of any length, buffering only a bounded window of its symbols.

        A token is stable, and is emitted, once ``lookahead`` symbols have been read beyond it or the word has ended.
        """
        source, window = iter(symbols), []
        while True:
            window += islice(source, self._capacity - len(window))
            tentative_tokens = self.merge(window)
            if len(window) < self._capacity:
                yield from tentative_tokens
                return
            consumed = 0
            for token in tentative_tokens:
                end = consumed + self._lengths.get(token, 1)
                if end + self.lookahead > len(window):
                    break
                yield token
                consumed = end
            del window[:consumed]

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Merge ``symbols`` into tokens, assuming no further input follows."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._merged)
        tokens = [None, *symbols, None]
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            del tokens[index], ranks[index]
            tokens[index] = merged = self._merged[min_rank]
            ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge_rank)
            ranks[index] = get_rank((merged, tokens[index + 1]), no_merge_rank)
        return tokens[1:-1]


def _token_lengths(merges: Sequence[Merge]) -> dict[int, int]:
    """Return the length in symbols of every token that a merge consumes or produces."""
    lengths: dict[int, int] = {}
    for left, right, merged in merges:
        if merged in lengths:
            raise ValueError(
                f"Token {merged} is made twice or after its first use, so no lookahead is known."
            )
        lengths[merged] = lengths.setdefault(left, 1) + lengths.setdefault(right, 1)
    return lengths


def _compute_lookahead(merges: Sequence[Merge], lengths: dict[int, int]) -> int:
    """Return how many trailing symbols of a window may be tokenized differently once more input is read.

    ``lookback`` is how far from the end a token can start while being the first unstable one. If a merge's right
    token is unstable, so is its left token, which may either be merged or stay available for later merges.
    """
    lookback: dict[int, int] = {}
    for left, right, merged in merges:
        lookback[left] = lookback[merged] = max(
            lookback.get(left, 0), lookback.get(right, 0) + lengths[left]
        )
    return max(lookback.values(), default=0)
