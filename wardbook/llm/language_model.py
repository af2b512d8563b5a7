"""An n-gram language model backed by a log-frequency Bloom filter.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. N-grams are
identified by 64-bit hashes. The hash space is range-partitioned into segments, each with its own filter,
and the number of segments grows with the corpus. Counts are pre-aggregated per shard, so a frequent
n-gram is shuffled only once per shard, and hashes are shuffled as packed arrays. Each segment also
stores exact unigram counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import (
    search_sorted,
    mix64,
    pack,
    concat_ranges,
    run_offsets,
    run_sums,
    build_struct_array,
    unpack,
)
from wardbook.llm.bloom import LogFrequencyFilter
from wardbook.llm.texts import (
    SHARD_BYTES,
    WHITESPACE,
    TextBatch,
    iter_shards,
    text_function,
    hash_words,
)
from wardbook.llm.workers import MappedFile, set_default_arrow_batch_bytes, ship_package
from wardbook.scratch import materialize

_TEXT_BYTES_PER_SEGMENT = 8 << 20
# Keep scoring shards small: scoring holds about 40 values per token in memory alongside the full model.
_SCORING_SHARD_BYTES = 768 << 10
_BATCH_BYTES = 6 << 20
# The end token is represented by a space, which can never be a word.
_END_TOKEN_HASH = hash_words(pa.array([b" "]))[0]
# Result of an n-gram lookup: the filter's estimated count and, for unigrams, the exact count.
_LOOKUP_RESULT_DTYPE = np.dtype([("estimate", np.float64), ("exact", np.int64)])
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class ModelStats:
    """The model's order, segment count, training token count (``tokens``) and vocabulary size (``distinct``)."""

    order: int
    segments: int
    tokens: int
    distinct: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``table`` has one row per non-empty segment, and ``size`` is the total size in bytes."""

    table: DataFrame
    size: int
    totals: ModelStats


def train_model(
    documents: DataFrame,
    *,
    order: int = 3,
    bits_per_entry: int = 10,
    segment_bytes: int = _TEXT_BYTES_PER_SEGMENT,
) -> NgramModel:
    """Train an n-gram model on ``text``. Null text is treated as empty, and rows are not deduplicated.

    All n-grams of up to ``order`` tokens are stored without frequency pruning, so a context's count equals
    the sum of its continuations' counts. One segment is created per ``segment_bytes`` of text.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    num_segments = _pieces(documents, segment_bytes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts for batch in batches for texts in iter_shards(batch["text"])
        ):
            for length, (hashes, is_complete) in enumerate(
                _Tokens(texts).ngrams(order), 1
            ):
                keys, counts = np.unique(hashes[is_complete], return_counts=True)
                yield _batch_by_segment(
                    keys, length, num_segments, counts=counts.astype(np.uint32)
                )

    def build_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        segment = _Segment.build(batches, order, bits_per_entry)
        yield pa.record_batch(
            {"segment": pa.array(key, pa.int32()), **segment.as_columns()}
        )

    ship_package(documents.sparkSession)
    set_default_arrow_batch_bytes(documents.sparkSession, _BATCH_BYTES)
    partial_counts = documents.select("text").mapInArrow(
        count_ngrams, "segment int, length int, keys binary, counts binary"
    )
    segment_schema = "segment int, filter binary, words binary, word_counts binary, tokens long, distinct long, size long"
    table = materialize(
        partial_counts.groupBy("segment").applyInArrow(build_segment, segment_schema)
    )
    num_tokens, vocab_size, size = (
        total or 0
        for total in table.groupBy().sum("tokens", "distinct", "size").first()
    )
    return NgramModel(
        table.select("segment", *_Segment.CELLS),
        size,
        ModelStats(order, num_segments, num_tokens, vocab_size),
    )


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    *,
    prior: float = 20.0,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per row.

    ``unigram_score`` uses exact counts with add-one smoothing. ``score`` uses only the filter's estimates:
    starting from the same smoothing, it interpolates each higher order with the lower-order probability,
    which is weighted by ``prior`` plus the context count. Null or empty text is scored as a single end
    token. Duplicate rows are preserved.

    A model of up to ``broadcast_bytes`` is sent to every executor as a file shared by its workers. A larger
    model stays partitioned, and each shard's distinct n-grams are shuffled to the matching segments. Both
    strategies produce the same scores.
    """
    set_default_arrow_batch_bytes(documents.sparkSession, _BATCH_BYTES)
    score_fn = (
        _score_by_broadcast if model.size <= broadcast_bytes else _score_by_shuffle
    )
    return score_fn(
        documents.select("doc_id", "text"), model.table, model.totals, prior
    )


class _Tokens:
    def __init__(self, texts: TextBatch) -> None:
        words = texts.lower().words(WHITESPACE)
        vocabulary, word_ids = words.numbered()
        self.hashes = np.insert(
            hash_words(vocabulary)[word_ids], words.offsets[1:], _END_TOKEN_HASH
        )
        self.offsets = words.offsets + np.arange(len(texts) + 1)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the hash of the n-gram ending at each token and a mask of those within one text.

        The previous text's end token doubles as the start token, wrapping around for the first text.
        """
        hashes = self.hashes
        position = concat_ranges(0, np.diff(self.offsets))
        for length in range(1, order + 1):
            if length > 1:
                hashes = mix64(np.roll(hashes, 1)) + self.hashes
            yield hashes, position >= length - 2


class _NgramLookups:
    """Collects a batch's distinct n-gram keys by length and computes scores from their lookup results."""

    def __init__(self, texts: TextBatch, order: int) -> None:
        tokens = _Tokens(texts)
        self._offsets = tokens.offsets
        self.keys = []
        self._places = []
        for hashes, is_complete in tokens.ngrams(order):
            keys, inverse = np.unique(hashes[is_complete], return_inverse=True)
            self.keys.append(keys)
            self._places.append((is_complete, inverse))

    def scores(
        self, results: Sequence[np.ndarray], totals: ModelStats, prior: float
    ) -> pa.StructArray:
        smoothed_total = totals.tokens + totals.distinct + 1
        _, unigram_idx = self._places[0]
        exact_counts = results[0]["exact"][unigram_idx]
        counts = results[0]["estimate"][unigram_idx]
        probability = np.minimum((counts + 1) / smoothed_total, 1)
        for (is_complete, inverse), result in zip(self._places[1:], results[1:]):
            context_counts = np.roll(counts, 1) * is_complete
            estimates = np.zeros(len(counts))
            estimates[is_complete] = result["estimate"][inverse]
            # An n-gram cannot be more frequent than its prefix or suffix; capping removes most false positives.
            counts = np.minimum(estimates, np.minimum(context_counts, counts))
            probability = (counts + (prior + context_counts) * probability) / (
                prior + 2 * context_counts
            )
        return build_struct_array(
            n_tokens=np.diff(self._offsets),
            n_known=run_sums(exact_counts > 0, self._offsets, np.int64),
            unigram_score=run_sums(
                np.log10((exact_counts + 1) / smoothed_total), self._offsets
            ),
            score=run_sums(np.log10(probability), self._offsets),
        )


class _WordCounts:
    """Exact ``counts`` keyed by sorted word ``hashes``, stored in the smallest dtype that fits the largest count."""

    def __init__(self, hashes: bytes = b"", counts: bytes = b"") -> None:
        self.hashes = np.frombuffer(hashes, np.uint64)
        self.counts = np.frombuffer(
            counts, f"u{len(counts) // len(self.hashes) if hashes else 1}"
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        indices, found = search_sorted(self.hashes, keys)
        counts = np.zeros(len(keys), np.int64)
        counts[found] = self.counts[indices[found]]
        return counts


class _Segment:
    """The Bloom filter and exact word counts for one hash range."""

    CELLS = ("filter", "words", "word_counts")

    def __init__(
        self,
        filter_bits: bytes = bytes(8),
        word_hashes: bytes = b"",
        word_counts: bytes = b"",
    ) -> None:
        self._filter = LogFrequencyFilter(np.frombuffer(filter_bits, np.uint64))
        self._words = _WordCounts(word_hashes, word_counts)

    @classmethod
    def build(
        cls, batches: Iterator[pa.RecordBatch], order: int, bits_per_entry: int
    ) -> _Segment:
        lengths = range(1, order + 1)
        totals = {
            length: (np.zeros(0, _key_type(length)), np.zeros(0, np.int64))
            for length in lengths
        }
        for batch in batches:
            for length, (keys, counts) in totals.items():
                rows = batch.filter(pc.equal(batch["length"], length))
                keys = np.concatenate([keys, unpack(rows["keys"], keys.dtype)[0]])
                counts = np.concatenate([counts, unpack(rows["counts"], np.uint32)[0]])
                order = np.argsort(keys)
                offsets = run_offsets(keys := keys[order])
                totals[length] = keys[offsets[:-1]], run_sums(counts[order], offsets)

        entry_keys = [
            _to_filter_keys(keys, length) for length, (keys, _) in totals.items()
        ]
        entry_counts = [counts for _, counts in totals.values()]
        bloom_filter = LogFrequencyFilter.of(
            np.concatenate(entry_keys), np.concatenate(entry_counts), bits_per_entry
        )
        word_hashes, counts = totals[1]
        downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return cls(
            bloom_filter.words.tobytes(),
            word_hashes.tobytes(),
            downcast_counts.tobytes(),
        )

    def as_columns(self) -> dict[str, list]:
        arrays = (self._filter.words, self._words.hashes, self._words.counts)
        row = {name: array.tobytes() for name, array in zip(self.CELLS, arrays)}
        size = sum(map(len, row.values()))
        row |= {
            "tokens": int(self._words.counts.sum()),
            "distinct": len(self._words.hashes),
            "size": size,
        }
        return {name: [value] for name, value in row.items()}

    def answer(self, keys: np.ndarray, length: int) -> np.ndarray:
        results = np.zeros(len(keys), _LOOKUP_RESULT_DTYPE)
        results["estimate"] = self._filter.counts(_to_filter_keys(keys, length))
        if length == 1:
            results["exact"] = self._words.of(keys)
        return results


class _MappedModel:
    """All segments concatenated in a memory-mapped file, so one pass per level probes every filter."""

    def __init__(self, table: DataFrame, num_segments: int) -> None:
        # Byte offset and size of each segment's buffers. Missing segments point to the empty filter at offset 0.
        self._cells = np.tile([(0, 8), (0, 0), (0, 0)], (num_segments, 1, 1))
        self._file = MappedFile(table.sparkSession, self._lay_out(table))

    def _lay_out(self, table: DataFrame) -> Iterator[bytes]:
        """Yield the file's buffers, each padded to a 64-bit boundary, and record their offsets and sizes."""
        offset = 8
        yield bytes(offset)
        for segment_id, *buffers in table.toLocalIterator():
            for i, buffer in enumerate(buffers):
                self._cells[segment_id, i] = offset, len(buffer)
                padded = buffer + bytes(-len(buffer) % 8)
                offset += len(padded)
                yield padded

    def answer(self, keys: np.ndarray, length: int) -> np.ndarray:
        content = self._file.content
        segment_ids, offsets = _find_segments(keys, len(self._cells))
        spans = np.repeat(self._cells[segment_ids, 0].T // 8, np.diff(offsets), axis=1)
        filters = LogFrequencyFilter(np.frombuffer(content, np.uint64))
        results = np.zeros(len(keys), _LOOKUP_RESULT_DTYPE)
        results["estimate"] = filters.counts(
            _to_filter_keys(keys.astype(_key_type(length)), length), spans
        )
        if length == 1:
            for buffer_spans, (start, end) in zip(
                self._cells[segment_ids, 1:].tolist(), pairwise(offsets)
            ):
                word_counts = _WordCounts(
                    *[content[offset : offset + size] for offset, size in buffer_spans]
                )
                results["exact"][start:end] = word_counts.of(keys[start:end])
        return results


def _score_by_broadcast(
    documents: DataFrame, table: DataFrame, totals: ModelStats, prior: float
) -> DataFrame:
    model = _MappedModel(table, totals.segments)

    def score_shard(texts: TextBatch) -> pa.StructArray:
        lookups = _NgramLookups(texts, totals.order)
        results = [
            model.answer(keys, length) for length, keys in enumerate(lookups.keys, 1)
        ]
        return lookups.scores(results, totals, prior)

    scores = text_function(
        documents.sparkSession, score_shard, _SCORES_SCHEMA, _SCORING_SHARD_BYTES
    )("text")
    return documents.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )


def _score_by_shuffle(
    documents: DataFrame, table: DataFrame, totals: ModelStats, prior: float
) -> DataFrame:
    def build_requests(shard: pa.Table) -> pa.Table:
        lookups = _NgramLookups(TextBatch.of(shard["text"]), totals.order)
        batches = [
            _batch_by_segment(keys, length, totals.segments)
            for length, keys in enumerate(lookups.keys, 1)
        ]
        requests = pa.Table.from_batches(batches)
        return requests.append_column(
            "shard", pa.repeat(shard["shard"][0], len(requests))
        )

    def lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the requested n-grams. Each segment's model row has length 0, so it sorts before its requests."""
        current_segment: dict[int, _Segment] = {}
        for batch in batches:
            segment_ids = batch["segment"].to_numpy()
            lengths = batch["length"].to_numpy()
            for start, end in pairwise(run_offsets(segment_ids, lengths)):
                rows, segment_id, length = (
                    batch[start:end],
                    int(segment_ids[start]),
                    int(lengths[start]),
                )
                if length == 0:
                    current_segment = {
                        segment_id: _Segment(
                            *[rows[column][0].as_py() for column in _Segment.CELLS]
                        )
                    }
                    continue
                keys, offsets = unpack(rows["keys"], _key_type(length))
                results = pack(
                    current_segment.get(segment_id, _Segment()).answer(keys, length),
                    offsets,
                ).cast(pa.binary())
                yield rows.select(["shard", "segment", "length"]).append_column(
                    "answers", results
                )

    def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        ordered = responses.sort_by("segment")
        by_length = [
            ordered.filter(pc.field("length") == length + 1)["answers"]
            for length in range(totals.order)
        ]
        results = [
            unpack(packed.combine_chunks(), _LOOKUP_RESULT_DTYPE)[0]
            for packed in by_length
        ]
        scores = _NgramLookups(TextBatch.of(shard["text"]), totals.order).scores(
            results, totals, prior
        )
        return pa.Table.from_struct_array(scores).add_column(
            0, "doc_id", shard["doc_id"]
        )

    shard_id = F.pmod(F.xxhash64("doc_id", "text"), _pieces(documents, SHARD_BYTES))
    sharded_df = documents.withColumn("shard", shard_id)
    requests_df = sharded_df.groupBy("shard").applyInArrow(
        build_requests, "segment int, length int, keys binary, shard long"
    )
    combined_df = table.withColumn("length", F.lit(0)).unionByName(
        requests_df, allowMissingColumns=True
    )
    combined_df = combined_df.repartition("segment").sortWithinPartitions(
        "segment", "length"
    )
    responses_df = combined_df.mapInArrow(
        lookup_counts, "shard long, segment int, length int, answers binary"
    )
    output_schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(responses_df.groupBy("shard"))
        .applyInArrow(score_shard, output_schema)
    )


def _pieces(documents: DataFrame, partition_bytes: int) -> int:
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    return 1 + (total_bytes or 0) // partition_bytes


def _key_type(length: int) -> type:
    """Return the key dtype for n-grams of the given length.

    Higher-order n-grams need only 32 bits: within a segment, collisions are far rarer than filter false positives.
    """
    return np.uint64 if length == 1 else np.uint32


def _to_filter_keys(keys: np.ndarray, length: int) -> np.ndarray:
    return keys + np.uint64(length << 32)


def _find_segments(
    keys: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct segment IDs for sorted hashes, and each segment's offsets into ``keys``."""
    segment_ids = ((keys >> 32) * num_segments >> 32).astype(np.int32)
    offsets = run_offsets(segment_ids)
    return segment_ids[offsets[:-1]], offsets


def _batch_by_segment(
    keys: np.ndarray, length: int, num_segments: int, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    segment_ids, offsets = _find_segments(keys, num_segments)
    arrays = {"keys": keys.astype(_key_type(length)), **extra_columns}
    packed = {
        name: pack(array, offsets).cast(pa.binary()) for name, array in arrays.items()
    }
    return pa.record_batch(
        {
            "segment": segment_ids,
            "length": np.full(len(segment_ids), length, np.int32),
            **packed,
        }
    )
