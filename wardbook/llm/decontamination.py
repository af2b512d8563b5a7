"""Benchmark decontamination of training documents, using one FM-index per corpus shard.

The benchmark is broadcast to avoid shuffling documents. Words are runs of ASCII letters, digits
and non-ASCII characters; only ASCII letters are lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    find_run_ids,
    offsets_to_run_ids,
    concat_ranges,
    build_struct_array,
)
from wardbook.llm.fm_index import FMIndex
from wardbook.llm.rows import unique_column_name
from wardbook.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    SHARD_BYTES,
    TextBatch,
    text_function,
    lookup_word_ids,
)
from wardbook.scratch import materialize

# Symbol 0 terminates the shard, 1 terminates a document, and word IDs start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_OVERLAP_SCHEMA = "n_words long, items array<string>, spans array<struct<first_word long, end_word long, start long, end long>>"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items (``item_id``, ``text``) and their matching settings.

    Each item is split into sliding phrases of ``window`` words; a shorter item is a single phrase.
    Items without words never match. Rows sharing an ID are reported as one item; rows with a null ID
    still produce spans but are omitted from the reported IDs. Each broadcast holds at most
    ``broadcast_bytes`` of items, or one oversized item, so a larger benchmark requires multiple passes
    over the corpus. Each index covers about ``shard_bytes`` of text.
    """

    items: DataFrame
    window: int = 10
    broadcast_bytes: int = 32 << 20
    shard_bytes: int = SHARD_BYTES


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched ``items`` (sorted as strings) and contaminated ``spans`` per row.

    Overlapping or adjacent matches are merged. Spans are zero-based, half-open ranges in both words
    (``first_word``, ``end_word``) and code points (``start``, ``end``). Null text has zero words.
    Duplicate rows are preserved.
    """
    return _with_overlap(
        documents.select("doc_id", "text"), benchmark, "overlap"
    ).select("doc_id", "overlap.*")


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows whose text contains a benchmark phrase. Rows with null text are kept."""
    overlap_col = unique_column_name(documents, "overlap")
    return (
        _with_overlap(documents, benchmark, overlap_col)
        .filter(F.size(f"{overlap_col}.spans") == 0)
        .drop(overlap_col)
    )


def remove_contaminated_spans(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Remove contaminated spans from ``text``, keeping all rows. Clean and null texts are unchanged."""
    overlap_col = unique_column_name(documents, "overlap")
    text = F.col("text")
    spans = F.col(overlap_col)["spans"]
    clean_fragments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(text)),
        lambda start, end: text.substr(start + 1, end - start),
    )
    clean_text = F.when(text.isNotNull(), F.array_join(clean_fragments, ""))
    return (
        _with_overlap(documents, benchmark, overlap_col)
        .withColumn("text", clean_text)
        .drop(overlap_col)
    )


class _PhraseIndex:
    """Benchmark phrases, stored as ranges into a single array of word IDs."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TextBatch.of(items["text"]).lower().words(ASCII_NON_ALPHANUMERIC)
        self.vocabulary, self.words = words.numbered()
        self.item_ids = items["item_id"].combine_chunks()
        lengths = np.minimum(words.counts, window)
        phrases_per_item = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.item = offsets_to_run_ids(lengths_to_offsets(phrases_per_item)).astype(
            np.int32
        )
        self.ends = concat_ranges(
            words.offsets[:-1] + lengths, phrases_per_item
        ).astype(np.int32)
        self.lengths = lengths[self.item].astype(np.int32)

    def overlap(self, texts: TextBatch) -> pa.StructArray:
        words = texts.lower().words(ASCII_NON_ALPHANUMERIC)
        vocabulary, word_ids = words.numbered()
        symbols = np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
        index = FMIndex(np.append(symbols, np.int32(0)))

        shard_word_ids = lookup_word_ids(self.vocabulary, vocabulary)
        query_symbols = np.where(shard_word_ids >= 0, shard_word_ids + _FIRST_WORD, -1)[
            self.words
        ]
        first_rows, counts = index.search(query_symbols, self.ends, self.lengths)

        # Deduplicate by first index row and length, so a phrase shared by several items is located only once.
        matches = np.flatnonzero(counts)
        dedup_keys = first_rows[matches] * (len(symbols) + 1) + self.lengths[matches]
        sort_idx = np.argsort(dedup_keys)
        matches = matches[sort_idx]
        _, group_starts, group_sizes = np.unique(
            dedup_keys[sort_idx], return_index=True, return_counts=True
        )
        unique_matches = matches[group_starts]
        phrase_idx = offsets_to_run_ids(lengths_to_offsets(counts[unique_matches]))
        positions = index.locate(
            concat_ranges(first_rows[unique_matches], counts[unique_matches])
        )
        document_starts = words.offsets + np.arange(len(texts) + 1)

        hit_docs, hit_phrases = np.unique(
            [find_run_ids(document_starts, positions), phrase_idx], axis=1
        )
        hit_items = self.item[
            matches[concat_ranges(group_starts[hit_phrases], group_sizes[hit_phrases])]
        ]
        hit_docs, hit_items = np.unique(
            [np.repeat(hit_docs, group_sizes[hit_phrases]), hit_items], axis=1
        )

        starts, ends = _merge_intervals(
            positions, positions + self.lengths[unique_matches][phrase_idx]
        )
        doc_idx = find_run_ids(document_starts, starts)
        spans = build_struct_array(
            first_word=starts - document_starts[doc_idx],
            end_word=ends - document_starts[doc_idx],
            start=texts.code_points(doc_idx, words.starts[starts - doc_idx]),
            end=texts.code_points(doc_idx, words.ends[ends - doc_idx - 1]),
        )
        items = build_list_array(self.item_ids.take(hit_items), hit_docs, len(texts))
        return build_struct_array(
            n_words=words.counts,
            items=items,
            spans=build_list_array(spans, doc_idx, len(texts)),
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _with_overlap(
    documents: DataFrame, benchmark: Benchmark, output_col: str
) -> DataFrame:
    if benchmark.window < 1:
        raise ValueError("window must be positive")
    first_chunk, *remaining_chunks = _split_for_broadcast(benchmark)
    df = documents.withColumn(output_col, _find_overlap(first_chunk, benchmark))
    overlap = F.col(output_col)
    chunk_overlap_col = unique_column_name(df, "further")
    for chunk in remaining_chunks:
        df = materialize(df).withColumn(
            chunk_overlap_col, _find_overlap(chunk, benchmark)
        )
        df = df.withColumn(
            output_col, _merge_overlaps(overlap, F.col(chunk_overlap_col))
        ).drop(chunk_overlap_col)
    item_ids = F.array_sort(F.array_distinct(F.array_compact(overlap["items"])))
    return df.withColumn(output_col, overlap.withField("items", item_ids))


def _split_for_broadcast(benchmark: Benchmark) -> list[DataFrame]:
    items = (
        benchmark.items.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_chunks = 1
    while True:
        chunk_id = F.pmod(F.xxhash64("item_id", "text"), num_chunks)
        chunk_sizes = items.groupBy(chunk_id).agg(
            F.sum(item_bytes).alias("bytes"), F.count("*").alias("items")
        )
        if chunk_sizes.filter(
            (F.col("bytes") > benchmark.broadcast_bytes) & (F.col("items") > 1)
        ).isEmpty():
            return [items.filter(chunk_id == i) for i in range(num_chunks)]
        num_chunks *= 2


def _find_overlap(items: DataFrame, benchmark: Benchmark) -> Column:
    spark = items.sparkSession
    phrases_bc = spark.sparkContext.broadcast(
        _PhraseIndex(items.toArrow(), benchmark.window)
    )
    return text_function(
        spark,
        lambda texts: phrases_bc.value.overlap(texts),
        _OVERLAP_SCHEMA,
        benchmark.shard_bytes,
    )("text")


def _merge_overlaps(left: Column, right: Column) -> Column:
    """Merge the matched items and spans from two passes over the same text."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.element_at(acc, -1)
        merge_fns = (F.least, F.greatest, F.least, F.greatest)
        merged_span = F.struct(
            *[
                fn(last[field], span[field]).alias(field)
                for field, fn in zip(_SPAN_FIELDS, merge_fns)
            ]
        )
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(
            span["first_word"] > last["end_word"], F.array_append(acc, span)
        ).otherwise(extended)

    spans = F.array_sort(F.concat(left["spans"], right["spans"]))
    merged_spans = F.aggregate(spans, F.slice(spans, 1, 1), merge_span)
    return left.withField("items", F.concat(left["items"], right["items"])).withField(
        "spans", merged_spans
    )
