"""Test language identification against a reference PPM coder and on held-out documents. All texts are synthetic."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    create_df,
    read_input_rows,
    generate_text,
    write_tables,
)
from wardbook.llm import language, queries
from wardbook.llm.texts import TextBatch

SYLLABLES = {"one": "ka lo mi ne su", "two": "ßü zé rö ach pf"}
TRAINING = [
    (n, generate_text(n, 80, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(6)
]


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [(20, None, "one"), (21, "unlabeled", None), (22, "", "three")]
    return language.train_language_models(
        create_df(spark, TRAINING + TRAINING[:2] + invalid_rows)
    )


def reference_code_length(
    training_texts: list[str], text: str, order: int = 3
) -> float:
    def get_context_byte_pairs(text: str):
        data = b"\xff" * order + text.encode()
        return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1

    def compute_bit_cost(context: bytes, byte: int) -> float:
        probability, excluded = 1.0, set()
        for byte_counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return -math.log2(probability * byte_counts[byte] / total)
            probability *= len(byte_counts) / total
            excluded |= byte_counts.keys()
        return -math.log2(probability / (256 - len(excluded)))

    return sum(compute_bit_cost(*pair) for pair in get_context_byte_pairs(text))


@pytest.mark.parametrize("stretch", [2, 50, 1 << 20])
def test_code_lengths_match_reference_ppm_coder(models, monkeypatch, stretch):
    monkeypatch.setattr(language, "SHARD_BYTES", stretch)
    texts = [
        generate_text(50, 30, SYLLABLES["one"]),
        generate_text(51, 30, SYLLABLES["two"]),
        "ka",
        "k",
        *EDGE_CASE_TEXTS[:-1],
    ]
    expected = [
        [
            reference_code_length(
                [text for _, text, label in TRAINING if label == lang], text or ""
            )
            for text in texts
        ]
        for lang in SYLLABLES
    ]
    assert np.allclose(models.code_lengths(TextBatch.of(pa.array(texts))), expected)


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, models
):
    mixed_text = (
        generate_text(1, 500, SYLLABLES["one"])
        + " "
        + generate_text(2, 50_000, SYLLABLES["two"])
    )
    rows = [
        (1, mixed_text),
        (2, None),
        (3, ""),
        (4, "12 ½ 😀"),
        (4, "12 ½ 😀"),
        (None, "kalo mine"),
    ]
    predictions_df = language.identify_languages(create_df(spark, rows), models)
    expected = [
        (1, "two", 1),
        (2, "und", 0),
        (3, "und", 0),
        (4, "und", 0),
        (4, "und", 0),
        (None, "one", 1),
    ]
    assert_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score)"), expected
    )


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, models):
    documents = create_df(
        spark, [(1, "kalo mine suka"), (2, "совсем другой язык"), (3, None), (4, "42")]
    )
    filtered_df = language.filter_known_languages(documents, models)
    assert filtered_df.collect() == documents.filter("doc_id = 1").collect()


def test_ties_resolve_to_first_language_and_sample_size_is_bounded(spark):
    rows = [(n, f"same words {n:03}", lang) for lang in ("b", "a") for n in range(100)]
    tied_models = language.train_language_models(
        create_df(spark, rows), sample_bytes=50
    )
    assert [tree.levels[0].totals.sum() for tree in tied_models.trees.values()] == [
        56,
        56,
    ]
    (prediction,) = tied_models.predict(TextBatch.of(pa.array(["words"]))).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("a", 0.5)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path, data_dir):
    ground_truth = read_input_rows(data_dir, "documents", 3)
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang in ground_truth
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = [
        (doc_id, text, "leaked" if doc_id in held_out_labels else lang)
        for doc_id, text, lang in ground_truth
    ]
    result = queries.document_languages(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out_labels.keys()
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in result)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in result
                if row.held_out
            ]
        )
        >= 0.98
    )
