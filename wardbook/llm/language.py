"""Language identification using prediction by partial matching (PPM, escape method C, with exclusion).

Each language is modeled by a byte-level context tree with static counts. A text is assigned the
language whose model encodes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.arrays import search_sorted, pack, run_sums, build_struct_array
from wardbook.llm.texts import SHARD_BYTES, TextBatch, text_function
from wardbook.llm.workers import ship_package
from wardbook.operators.lookup import join_lookup
from wardbook.scratch import materialize, create_scratch_folder

UNDETERMINED_LANGUAGE = "und"
# A byte and its context must fit in one 64-bit integer.
MAX_ORDER = 6
# Limits the broadcast size: the trees use about 50 bytes per distinct n-gram.
MAX_MODEL_NGRAMS = 5_000_000


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for contexts of one length. Each n-gram packs a context with the next byte in the low bits."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count of each context's continuation bytes in the next shorter context, excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """A PPM model of one language with contexts of up to ``order`` bytes, built from highest-order n-gram counts."""

    def __init__(
        self, max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
    ) -> None:
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                _last_bytes(max_order_ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(inverse, max_order_counts)
            contexts, starts, escapes = np.unique(
                ngrams >> 8, return_index=True, return_counts=True
            )
            if length:
                lower_level = self.levels[-1]
                weights = lower_level.counts[
                    np.searchsorted(lower_level.grams, _last_bytes(ngrams, length))
                ]
            else:
                weights = np.ones(len(ngrams))
            totals = np.add.reduceat(counts, starts)
            excluded = np.add.reduceat(weights, starts)
            self.levels.append(
                _ContextLevel(ngrams, counts, contexts, totals, escapes, excluded)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_idx, has_context = search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = search_sorted(level.grams, suffixes)
            weight = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            total = level.totals[context_idx] + level.escapes[context_idx] - excluded
            bits[pending] += np.log2(np.where(has_context, total / weight, 1))
            pending = pending[~has_ngram]
            excluded = np.where(has_context, level.excluded[context_idx], 0)[~has_ngram]
        bits[pending] += np.log2(256 - excluded)
        return bits


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return total code lengths in bits, with one row per language and one column per text."""
        bits = np.zeros((len(self.trees), len(texts)))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, inverse = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy().astype(np.intp),
            )
            bits += [
                run_sums(tree.code_lengths(unique_ngrams)[inverse], offsets)
                for tree in self.trees.values()
            ]
        return bits

    def predict(self, texts: TextBatch) -> pa.StructArray:
        if not self.trees:
            return pa.array(
                [(UNDETERMINED_LANGUAGE, 0.0, None)] * len(texts), _PREDICTION_TYPE
            )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        strings = pack(texts.octets, texts.offsets).view(pa.large_string())
        has_letter = pc.match_substring_regex(strings, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return build_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.trees.keys()).take(bits.argmin(axis=0)),
                UNDETERMINED_LANGUAGE,
            ),
            score=has_letter / np.exp2(min_bits - bits).sum(axis=0),
            bits_per_byte=pa.array(
                min_bits / np.maximum(np.diff(texts.offsets), 1), mask=~has_letter
            ),
        )


_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)


def train_language_models(
    labeled_df: DataFrame,
    *,
    order: int = 3,
    sample_texts: int = 1000,
    sample_bytes: int = 2 << 20,
) -> LanguageModels:
    """Train a context tree for each ``lang`` on a bounded sample of its ``text`` values.

    Each language's texts are hashed into ``sample_texts`` buckets, and the text with the minimum hash is
    selected from each. Selected texts are added without truncation until their total size reaches
    ``sample_bytes``. Rows with a null language, or with null or empty text, are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk, _ in _iter_ngrams(
                    TextBatch.of(batch["text"].filter(pc.equal(batch["lang"], lang))),
                    order,
                ):
                    ngrams, counts = np.unique(chunk, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    ship_package(labeled_df.sparkSession)
    valid_df = labeled_df.select(
        "lang", "text", F.xxhash64("text").alias("digest")
    ).filter("lang IS NOT NULL AND text != ''")
    with create_scratch_folder(labeled_df.sparkSession, "languages") as scratch_dir:
        sample_keys = materialize(
            _sample_training_texts(valid_df, sample_texts, sample_bytes), scratch_dir
        )
        sample_df = (
            join_lookup(valid_df, sample_keys, ["lang", "digest"])
            .select("lang", "text")
            .distinct()
        )
        partial_counts = sample_df.mapInArrow(
            count_ngrams, "lang string, gram long, count long"
        )
        total_counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
            scratch_dir,
        )
        if total_counts.count() > MAX_MODEL_NGRAMS:
            raise ValueError(
                "The models are too large to broadcast. Lower the order or the size of the sample."
            )
        table = total_counts.toArrow()

    def build_tree(lang: str) -> ContextTree:
        lang_counts = table.filter(pc.field("lang") == lang)
        return ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )

    return LanguageModels(
        order,
        {lang: build_tree(lang) for lang in sorted(table["lang"].unique().to_pylist())},
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (posterior probability) and ``bits_per_byte`` for each row.

    Ties resolve to the first language by name. Null texts and texts without letters get ``und``, a score
    of 0 and null ``bits_per_byte``, as do all texts if no language was trained. Duplicate rows are preserved.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents.sparkSession, models).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_known_languages(
    documents: DataFrame,
    models: LanguageModels,
    *,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Drop rows whose language prediction is undetermined, below ``min_score`` or above ``max_bits_per_byte``."""
    prediction = _predict_language(documents.sparkSession, models)
    return documents.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _predict_language(spark: SparkSession, models: LanguageModels) -> Column:
    models_bc = spark.sparkContext.broadcast(models)
    output_schema = "lang_pred string, score double, bits_per_byte double"
    return text_function(
        spark, lambda texts: models_bc.value.predict(texts), output_schema
    )("text")


def _sample_training_texts(
    valid_df: DataFrame, sample_texts: int, sample_bytes: int
) -> DataFrame:
    buckets = valid_df.groupBy("lang", F.pmod("digest", sample_texts))
    candidates = buckets.agg(
        F.min("digest").alias("digest"),
        F.min_by(F.octet_length("text"), "digest").alias("size"),
    )
    lang_window = Window.partitionBy("lang").orderBy("digest")
    cumulative_df = candidates.withColumn(
        "bytes_before", F.sum("size").over(lang_window) - F.col("size")
    )
    return cumulative_df.filter(F.col("bytes_before") < sample_bytes).select(
        "lang", "digest"
    )


def _iter_ngrams(
    texts: TextBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of byte n-grams, along with the text offsets within each chunk.

    Each n-gram is a byte plus the ``order`` bytes before it. Texts are left-padded with 0xFF, which never
    occurs in UTF-8.
    """
    windows = np.ndarray(
        len(texts.data), ">i8", bytes(7) + texts.data + bytes(1), strides=(1,)
    )
    lengths = np.diff(texts.offsets)
    for start in range(0, len(windows), SHARD_BYTES):
        ngrams = _last_bytes(windows[start : start + SHARD_BYTES], order + 1)
        offsets = texts.offsets - start
        for position in range(order):
            pad_idx = offsets[:-1][lengths > position] + position
            ngrams[pad_idx[(pad_idx >= 0) & (pad_idx < len(ngrams))]] |= 256 ** (
                order + 1
            ) - 256 ** (position + 1)
        yield ngrams, offsets.clip(0, len(ngrams))


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (256**count - 1)
