"""Queries that run each operator on a full table from a directory of ``<name>.parquet`` datasets.

Large outputs, such as spans and token ids, are reduced to digests so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import (
    bpe,
    decontamination,
    language,
    language_model,
    licenses,
    lines,
    pii,
    search,
    simhash,
)
from wardbook.llm.warc import archive
from wardbook.scratch import create_scratch_folder


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_language_holdout() -> Column:
    return in_fold(5, 0)


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the end-of-word BPE vocabulary from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return bpe.Vocabulary.load(spark, f"{folder}/word_bpe_49k.json")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a digest of its seed spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ],
        F.sha2(format_spans(filter_spans(*pii.SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the pages through a WARC archive and return each one's record type, payload size and digest."""
    folder = str(create_scratch_folder(spark, "archive"))
    archive.write_pages(read_table(spark, sf_dir, "pages"), folder)
    size = F.length("payload").cast("long")
    digest = archive.payload_digest("payload")
    restored = archive.read_pages(
        spark, folder, payload_bytes=size, payload_digest=digest
    )
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = is_language_holdout()
    predictions = language.identify_languages(
        documents, language.train_language_models(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, and a digest of the matched items."""
    benchmark = decontamination.Benchmark(read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return decontamination.find_contamination(
        read_table(spark, sf_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under the exact unigram and trigram models, holding out one seventh."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(7, 2)
    model = language_model.train_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def best_matching_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", search.quantize("embedding").alias("vector")
    )
    return search.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return digest_tokens(
        read_table(spark, sf_dir, "documents"), load_default_vocabulary(spark)
    ).drop("ids")


def digest_tokens(documents: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    return bpe.tokenize(documents, vocabulary, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's key phrase positions and labels, all its labels, and its highest template containment."""

    def format_labels(labels: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels(F.concat("phrases.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with boilerplate removed, and the count and indices of the dropped lines."""
    return lines.deduplicate_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "text",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.array_join(F.col("dropped_lines").cast("array<string>"), ",").alias(
            "dropped_lines"
        ),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
