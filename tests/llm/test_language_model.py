"""Test the Bloom filter and language model scores against exact counts. All texts are synthetic."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    create_df,
    numbered,
    generate_text,
    split_on_whitespace,
    write_tables,
)
from tests.support import assert_same_rows
from wardbook import scratch
from wardbook.llm import language_model, queries
from wardbook.llm.bloom import LogFrequencyFilter
from wardbook.llm.language_model import score_documents, train_model
from wardbook.llm.texts import text_function

END_TOKEN = " "


def quantize_count(count: int) -> float:
    return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count else 0


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(generate_text(rng.randrange(40), 6) for _ in range(count))


def test_bloom_filter_never_underestimates_and_has_low_error_rate():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**45)
    bloom_filter = LogFrequencyFilter.of(keys, counts, bits_per_entry=10)
    expected = np.array([quantize_count(count) for count in counts.tolist()])
    assert (bloom_filter.counts(keys) >= expected).all()
    assert (
        np.mean(bloom_filter.counts(keys) > expected) < 0.03
        and np.mean(bloom_filter.counts(absent_keys) > 0) < 0.03
    )
    assert bloom_filter.words.nbytes < 3 * len(keys)


def test_unigram_statistics_are_exact(spark, tmp_path):
    rows = numbered([generate_text(n, 200).title() for n in range(60)])

    def is_held_out(doc_id) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*split_on_whitespace(text), END_TOKEN]
    )
    total = counts.total()

    def build_expected_row(doc_id, text):
        token_counts = [
            counts[token] for token in [*split_on_whitespace(text), END_TOKEN]
        ]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            score,
        )

    result = queries.language_model_scores(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert_same_rows(
        [tuple(row)[:-1] for row in result], [build_expected_row(*row) for row in rows]
    )
    assert all(-math.inf < row.score <= 0 for row in result)


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    return [*[generate_sentences(n, 30) for n in range(20)], None, "", "one", "one"]


@pytest.fixture(scope="module")
def roomy_model(spark, training):
    return train_model(
        create_df(spark, list(enumerate(training))),
        bits_per_entry=20_000,
        segment_bytes=500,
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**30, 0], ids=["broadcast", "spread over the cluster"]
)
def test_scores_match_quantized_counts_without_false_positives(
    spark, training, roomy_model, broadcast_bytes
):
    def extract_ngrams(text):
        tokens = (END_TOKEN, *split_on_whitespace(text), END_TOKEN)
        return [
            [tokens[pos - offset : pos + 1] for offset in range(min(pos, 2) + 1)]
            for pos in range(1, len(tokens))
        ]

    counts = Counter(
        ngram
        for text in training
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    quantized = Counter(
        {ngram: quantize_count(count) for ngram, count in counts.items()}
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def estimate_probability(unigram, *higher_order_ngrams):
        estimate = (quantized[unigram] + 1) / smoothed_total
        for ngram in higher_order_ngrams:
            estimate = (quantized[ngram] + (20 + quantized[ngram[:-1]]) * estimate) / (
                20 + 2 * quantized[ngram[:-1]]
            )
        return estimate

    rows = [
        *enumerate(
            [
                generate_sentences(100, 20),
                generate_text(200, 50),
                "unheard of",
                *training[-5:],
            ]
        ),
        (None, "one"),
    ]
    expected = [
        (
            n,
            math.fsum(
                math.log10(estimate_probability(*ngrams))
                for ngrams in extract_ngrams(text)
            ),
        )
        for n, text in rows
    ]
    scored_df = score_documents(
        create_df(spark, rows), roomy_model, broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [2**30, 0], ids=["broadcast", "spread over the cluster"]
)
def test_singleton_trigram_scores_higher_than_unseen_trigram(spark, broadcast_bytes):
    model = train_model(
        create_df(spark, [(1, "a b c"), (2, "d b e")]), bits_per_entry=20_000
    )
    documents = create_df(spark, [(1, "a b c"), (2, "a b e")])
    seen, unseen = (
        score_documents(documents, model, broadcast_bytes=broadcast_bytes)
        .orderBy("doc_id")
        .collect()
    )
    # Both texts have the same unigram and bigram frequencies, so only trigrams affect the score difference.
    assert seen.unigram_score == unseen.unigram_score
    assert seen.score > unseen.score


def test_held_out_text_scores_higher_than_shuffled_text(spark, training):
    words = generate_sentences(100, 50).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    model = train_model(create_df(spark, list(enumerate(training))))
    original, shuffled = (
        score_documents(create_df(spark, rows), model).orderBy("doc_id").collect()
    )
    assert original.unigram_score == pytest.approx(shuffled.unigram_score)
    assert (
        original.score > original.unigram_score / 2
        and shuffled.score < original.unigram_score
    )


@pytest.mark.parametrize(
    ("words", "segment_bytes"),
    [(20_000, 2000), (3, 1)],
    ids=["full segments", "empty segments"],
)
def test_broadcast_and_distributed_scoring_have_same_false_positives(
    spark, words, segment_bytes
):
    model = train_model(
        create_df(spark, [(1, generate_text(1, words))]),
        bits_per_entry=3,
        segment_bytes=segment_bytes,
    )
    documents = create_df(spark, numbered([generate_text(n, 100) for n in range(20)]))
    distributed_rows = score_documents(documents, model, broadcast_bytes=0).collect()
    assert_same_rows(
        score_documents(documents, model), [tuple(row) for row in distributed_rows]
    )


def test_scoring_worker_does_not_copy_model(spark, training, roomy_model, monkeypatch):
    max_bytes = roomy_model.size // 4

    def traced_text_function(session, compute, *args):
        def compute_with_memory_check(texts):
            tracemalloc.start()
            try:
                scores, (_, peak_bytes) = (
                    compute(texts),
                    tracemalloc.get_traced_memory(),
                )
            finally:
                tracemalloc.stop()
            if peak_bytes > max_bytes:
                raise MemoryError(
                    f"scoring allocated {peak_bytes} bytes, more than {max_bytes}"
                )
            return scores

        return text_function(session, compute_with_memory_check, *args)

    monkeypatch.setattr(language_model, "text_function", traced_text_function)
    (row,) = score_documents(
        create_df(spark, [(1, training[0])]), roomy_model
    ).collect()
    assert row.n_known == row.n_tokens == len(split_on_whitespace(training[0])) + 1


def test_workers_receive_model_from_unmounted_filesystem(
    spark, roomy_model, tmp_path, monkeypatch
):
    documents = create_df(spark, numbered([generate_sentences(n, 5) for n in range(5)]))
    expected = [tuple(row) for row in score_documents(documents, roomy_model).collect()]
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(scratch, "shared_folder", lambda _: "viewfs://models/shared")
    assert_same_rows(score_documents(documents, roomy_model), expected)
