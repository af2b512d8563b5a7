"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches if it contains a given fraction of a template's distinct words. Words are sorted by ascending
corpus frequency, and the prefix, length and positional filters of PPJoin (Xiao et al., 2008) prune candidate
pairs without false negatives. The templates are broadcast, so only the template word counts are shuffled.
Words are lowercased runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import (
    search_sorted,
    build_list_array,
    lengths_to_offsets,
    find_run_ids,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    run_sums,
    build_struct_array,
)
from wardbook.llm.license_notices import KEY_PHRASES, TEMPLATES
from wardbook.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    TextBatch,
    WordBatch,
    iter_shards,
    text_function,
    lookup_word_ids,
)
from wardbook.llm.workers import ship_package

# Limits the size of the template broadcast. This is many times the size of all public licenses combined.
MAX_TEMPLATE_WORDS = 5_000_000
_FINDINGS_SCHEMA = (
    "n_words long, phrases array<struct<word long, label string>>, "
    "matches array<struct<word long, label string, containment double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    key_phrases: Mapping[str, str] = KEY_PHRASES,
    *,
    threshold: float = 0.9,
    stride: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the key ``phrases`` found and the template ``matches`` for each row.

    ``templates`` and ``key_phrases`` map text to a label. Findings are sorted by ``word``, the zero-based
    index of their first word. Blocks span ``2 * stride`` words and start every ``stride`` words, ignoring line
    breaks, so any passage of up to ``stride`` words fits in one block. The stride is raised to the length of
    the longest template if needed. Null and empty texts have no findings. Duplicate rows are preserved.
    """
    if not 0 < threshold <= 1 or stride < 1:
        raise ValueError("threshold must be above 0 and at most 1, and stride positive")
    notice_words = _split_words([*templates, *key_phrases])
    if not notice_words.counts.all() or len(notice_words) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Each wording needs a word, and all of them may have {MAX_TEMPLATE_WORDS} words."
        )
    vocabulary = _sort_by_frequency(documents, notice_words.numbered()[0])
    spark = documents.sparkSession
    scanner = spark.sparkContext.broadcast(
        _LicenseScanner(vocabulary, templates, key_phrases, threshold, stride)
    )
    findings = text_function(
        spark, lambda texts: scanner.value.scan(texts), _FINDINGS_SCHEMA
    )("text")
    return documents.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


class TokenSets:
    """Sorted sets of token ids less than ``universe``. Empty sets are omitted."""

    def __init__(self, set_ids: np.ndarray, tokens: np.ndarray, universe: int) -> None:
        self._universe = universe
        self._members = np.unique(set_ids * universe + tokens)
        set_ids, self.tokens = np.divmod(self._members, universe)
        self.offsets = run_offsets(set_ids)
        self.names, self.sizes = set_ids[self.offsets[:-1]], np.diff(self.offsets)
        self.owner = offsets_to_run_ids(self.offsets)
        # Suffix length: the number of tokens from each token (inclusive) to the end of its set.
        self.remaining = self.offsets[1:][self.owner] - np.arange(len(self.tokens))

    def contain(self, set_indices: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return search_sorted(
            self._members, self.names[set_indices] * self._universe + tokens
        )[1]


class ContainmentJoin:
    """Inverted index of template prefixes: the rarest tokens, of which any match must contain at least one."""

    def __init__(self, templates: TokenSets, universe: int, threshold: float) -> None:
        self._templates = templates
        self._needed = np.maximum(np.ceil(np.round(threshold * templates.sizes, 9)), 1)
        prefixes = np.flatnonzero(templates.remaining >= self._needed[templates.owner])
        self._postings = prefixes[np.argsort(templates.tokens[prefixes])]
        self._posting_offsets = lengths_to_offsets(
            np.bincount(templates.tokens[prefixes], minlength=universe)
        )

    def candidates(self, blocks: TokenSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the (block, template) index pairs that pass the prefix, length and positional filters."""
        probes = np.flatnonzero(blocks.remaining >= self._needed.min(initial=np.inf))
        counts = np.diff(self._posting_offsets)[blocks.tokens[probes]]
        postings = self._postings[
            concat_ranges(self._posting_offsets[blocks.tokens[probes]], counts)
        ]
        probes = np.repeat(probes, counts)
        block_idx = blocks.owner[probes]
        template_idx = self._templates.owner[postings]

        length_filtered = np.flatnonzero(
            blocks.sizes[block_idx] >= self._needed[template_idx]
        )
        pair_keys = (
            block_idx[length_filtered] * len(self._needed)
            + template_idx[length_filtered]
        )
        first_hits = length_filtered[np.unique(pair_keys, return_index=True)[1]]
        # Positional filter: both sets need enough tokens left, counting from their first common token.
        max_overlap = np.minimum(
            blocks.remaining[probes[first_hits]],
            self._templates.remaining[postings[first_hits]],
        )
        passed = first_hits[max_overlap >= self._needed[template_idx[first_hits]]]
        return block_idx[passed], template_idx[passed]

    def matches(self, blocks: TokenSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's block id, template id and containment (the fraction of the template in the block)."""
        block_idx, template_idx = self.candidates(blocks)
        sizes = self._templates.sizes[template_idx]
        tokens = self._templates.tokens[
            concat_ranges(self._templates.offsets[template_idx], sizes)
        ]
        overlap = run_sums(
            blocks.contain(np.repeat(block_idx, sizes), tokens),
            lengths_to_offsets(sizes),
            np.int64,
        )
        mask = overlap >= self._needed[template_idx]
        return (
            blocks.names[block_idx[mask]],
            self._templates.names[template_idx[mask]],
            overlap[mask] / sizes[mask],
        )


class _LicenseScanner:
    def __init__(
        self,
        vocabulary: pa.Array,
        templates: Mapping[str, str],
        key_phrases: Mapping[str, str],
        threshold: float,
        stride: int,
    ) -> None:
        words = _split_words(list(templates))
        sets = TokenSets(
            offsets_to_run_ids(words.offsets),
            lookup_word_ids(words.values, vocabulary),
            len(vocabulary),
        )
        self._vocabulary = vocabulary
        self._stride = int(words.counts.max(initial=stride))
        self._join = ContainmentJoin(sets, len(vocabulary), threshold)
        self._template_labels = pa.array(templates.values(), pa.string())
        self._phrases = [
            lookup_word_ids(_split_words([phrase]).values, vocabulary)
            for phrase in key_phrases
        ]
        self._phrase_labels = pa.array(key_phrases.values(), pa.string())

    def scan(self, texts: TextBatch) -> pa.StructArray:
        words = texts.lower().words(ASCII_NON_ALPHANUMERIC)
        tokens = lookup_word_ids(words.values, self._vocabulary)

        def group_by_text(
            starts: np.ndarray, **fields: np.ndarray | pa.Array
        ) -> pa.ListArray:
            text_idx = find_run_ids(words.offsets, starts)
            return build_list_array(
                build_struct_array(word=starts - words.offsets[text_idx], **fields),
                text_idx,
                len(texts),
            )

        phrase_starts, phrase_ids = self._find_phrases(tokens, words.offsets)
        block_starts, template_ids, containment = self._join.matches(
            self._blocks(tokens, words.offsets)
        )
        return build_struct_array(
            n_words=words.counts,
            phrases=group_by_text(
                phrase_starts, label=self._phrase_labels.take(phrase_ids)
            ),
            matches=group_by_text(
                block_starts,
                label=self._template_labels.take(template_ids),
                containment=containment,
            ),
        )

    def _blocks(self, tokens: np.ndarray, offsets: np.ndarray) -> TokenSets:
        """Build each block's token set, keyed by start position. Skip out-of-vocabulary words, which can't overlap."""
        positions = np.flatnonzero(tokens >= 0)
        text_idx = offsets_to_run_ids(np.searchsorted(positions, offsets))
        text_start = offsets[text_idx]
        text_end = offsets[text_idx + 1]
        starts = positions - (positions - text_start) % self._stride
        # Skip a trailing block of at most one stride, since the previous block already covers it.
        in_current = (starts == text_start) | (starts + self._stride < text_end)
        in_previous = starts > text_start
        block_ids = np.concatenate(
            [starts[in_current], starts[in_previous] - self._stride]
        )
        return TokenSets(
            block_ids,
            tokens[np.concatenate([positions[in_current], positions[in_previous]])],
            len(self._vocabulary),
        )

    def _find_phrases(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        matches = [np.zeros((2, 0), np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(tokens == phrase[0])
            starts = starts[
                starts + len(phrase) <= offsets[find_run_ids(offsets, starts) + 1]
            ]
            for i, token in enumerate(phrase):
                starts = starts[tokens[starts + i] == token]
            matches.append(np.stack([starts, np.full(len(starts), phrase_id)]))
        return np.unique(np.hstack(matches), axis=1)


def _split_words(texts: list[str]) -> WordBatch:
    return (
        TextBatch.of(pa.array(texts, pa.string())).lower().words(ASCII_NON_ALPHANUMERIC)
    )


def _sort_by_frequency(documents: DataFrame, vocabulary: pa.Array) -> pa.Array:
    """Sort the vocabulary by ascending corpus frequency."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for texts in (
            texts for batch in batches for texts in iter_shards(batch["text"])
        ):
            tokens = lookup_word_ids(
                texts.lower().words(ASCII_NON_ALPHANUMERIC).values,
                broadcast_vocab.value,
            )
            counts += np.bincount(tokens + 1, minlength=len(counts))
        seen = np.flatnonzero(counts[1:])
        yield pa.record_batch({"token": seen, "count": counts[1:][seen]})

    ship_package(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    totals = (
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    )
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[totals["token"].to_numpy()] = totals["count"].to_numpy()
    return vocabulary.take(np.argsort(frequency, kind="stable"))
