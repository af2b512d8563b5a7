"""Corpus preprocessing: language filtering, boilerplate removal, near-deduplication, decontamination and BPE.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last returns the retained rows with the
same columns as its input. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import decontamination, language, lines, queries, simhash
from wardbook.scratch import materialize, create_scratch_folder
from wardbook.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on labeled documents, then drop documents with an unknown language or null text."""
    models = language.train_language_models(docs.filter(~queries.is_language_holdout()))
    return language.filter_known_languages(docs, models)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents that contain only such lines, and recompute ``n_chars``.

    Each template is retained in the first document that contains it. Otherwise a page with many
    near-duplicates would be removed entirely.
    """
    cleaned_df = lines.drop_recurring_lines(docs, lines.TemplateTree(keep_first=True))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from the benchmark, or an entire shorter benchmark item."""
    benchmark = decontamination.Benchmark(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the IDs and the decoded text."""
    return queries.digest_tokens(docs, queries.load_default_vocabulary(spark))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
