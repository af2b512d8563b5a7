"""Detect near-duplicate documents with SimHash (Charikar, 2002) and a binary trie self-join.

Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than
half of the XXH64 hashes of the text's shingles, including duplicates. A text shorter than a shingle counts as
one shingle. Null and blank texts have fingerprint 0, which is matched like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardbook.llm.arrays import lengths_to_offsets, concat_ranges, run_sums
from wardbook.llm.rows import document_key, unique_column_name
from wardbook.llm.texts import WHITESPACE, TextBatch, text_function
from wardbook.llm.trie_join import hamming_links
from wardbook.operators.components import connected_components
from wardbook.operators.lookup import join_lookup
from wardbook.scratch import materialize, create_scratch_folder

_SEED = 42
# Counting bits takes 64 passes over a shard's hashes, so they should fit in the CPU cache.
_SHARD_BYTES = 256 << 10


def find_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and grouping is transitive.
    Fingerprints are deduplicated before the join. Duplicate rows are preserved.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("document.doc_id").alias("component_id")
    )
    return join_lookup(members, component_ids, ["component"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group, choosing the smallest id (nulls first).

    Texts are shuffled only if the selected keys are too large to broadcast, or to deduplicate a selected row.
    """
    join_key = unique_column_name(documents, "document")
    folder = create_scratch_folder(documents.sparkSession, "keepers")
    row_counts = (
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("component", "document")
        .count()
    )
    canonical_keys = row_counts.groupBy("component").agg(
        F.min(F.struct("document", "count")).alias("keeper")
    )
    canonical_keys = materialize(canonical_keys.select("keeper.*"), folder)
    # Match the materialized key type exactly, so the join needs no cast and dropDuplicates can reuse its shuffle.
    keyed = documents.withColumn(
        join_key, document_key().cast(canonical_keys.schema["document"].dataType)
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return keyed.join(
            keys.select(F.col("document").alias(join_key)), join_key, "left_semi"
        )

    unique_keys = canonical_keys.filter("count = 1")
    duplicate_keys = materialize(canonical_keys.filter("count > 1"), folder)
    return (
        filter_by_keys(unique_keys)
        .union(filter_by_keys(duplicate_keys).dropDuplicates([join_key]))
        .drop(join_key)
    )


def compute_fingerprints(texts: TextBatch, shingle_words: int) -> pa.Int64Array:
    words = texts.lower().words(WHITESPACE)
    all_words = pa.LargeListArray.from_arrays([0, len(words)], words.values)
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    bounds = zip(
        word_starts[first_words].data,
        (word_starts[first_words + np.repeat(lengths, shingle_counts)] - 1).data,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined[start:end], _SEED) for start, end in bounds),
        np.uint64,
        len(first_words),
    )

    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        bit_counts = run_sums(hashes.view(np.int64) >> bit & 1, offsets)
        fingerprints |= (2 * bit_counts > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    spark = documents.sparkSession
    folder = create_scratch_folder(spark, "simhash")
    simhash_udf = text_function(
        spark,
        lambda texts: compute_fingerprints(texts, shingle_words),
        "long",
        _SHARD_BYTES,
    )
    members = documents.select(
        document_key().alias("document"), simhash_udf("text").alias("fingerprint")
    )
    members = materialize(members, folder)
    edges = hamming_links(members.select("fingerprint").distinct(), max_distance)
    labels = materialize(
        connected_components(edges).toDF("fingerprint", "component"), folder
    )
    labeled = join_lookup(members, labels, ["fingerprint"], "left")
    return labeled.withColumn("component", F.coalesce("component", "fingerprint"))
