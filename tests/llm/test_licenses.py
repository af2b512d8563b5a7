"""Test license scanning against an all-pairs comparison of blocks and templates. All documents are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import (
    assert_rows,
    create_df,
    read_input_rows,
    numbered,
    split_alphanumeric_words,
    generate_text,
    write_tables,
)
from wardbook.llm import queries
from wardbook.llm.license_notices import KEY_PHRASES
from wardbook.llm.licenses import ContainmentJoin, TokenSets, scan_licenses


def make_token_sets(*sets: list[int]) -> TokenSets:
    return TokenSets(
        np.repeat(np.arange(len(sets)), list(map(len, sets))),
        np.concatenate(sets),
        universe=20,
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(30)]

    def sample_text(num_words: int) -> str:
        return " ".join(rng.choices(vocabulary, weights=range(1, 31), k=num_words))

    templates = {sample_text(rng.randint(1, 10)): f"t{n}" for n in range(25)}
    rows = list(enumerate(sample_text(rng.randint(0, 70)) for _ in range(120)))
    expected = []
    for doc_id, text in rows:
        words = text.split()
        for start in range(0, max(len(words) - 10, 1), 10):
            for template, label in templates.items():
                template_words = set(template.split())
                containment = Fraction(
                    len(template_words & set(words[start : start + 20])),
                    len(template_words),
                )
                expected += [(doc_id, start, label, float(containment))] * (
                    containment >= Fraction(threshold)
                )
    matches_df = scan_licenses(
        create_df(spark, rows), templates, {}, threshold=float(threshold), stride=10
    )
    assert expected
    assert_rows(matches_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_each_filter_prunes_a_candidate_before_verification():
    join = ContainmentJoin(
        make_token_sets([3, 4, 5, 6, 7], [19]), universe=20, threshold=0.8
    )
    fails_prefix = [5, 6, 7, 8]
    fails_length = [3, 4, 5]
    fails_position = [0, 1, 2, 4, 5, 6]
    passes_all = [4, 5, 6, 8]
    blocks = make_token_sets(fails_prefix, fails_length, fails_position, passes_all)
    assert [indices.tolist() for indices in join.candidates(blocks)] == [[3], [0]]
    assert not len(join.matches(blocks)[0])


def test_detects_key_phrases_and_assigns_license_labels(spark, tmp_path, data_dir):
    wrapped_notice = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# alteration, are permitted provided that the following conditions\n# are met:"
    )
    expected_labels = {
        f"{generate_text(1, 30_000)}\n{wrapped_notice}\n{generate_text(2, 99)}": "bsd",
        "Licensed under CC BY-NC 4.0. ALL rights\nreserved; cc by cc by": "cc-by,cc-by-nc,reserved",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "He was released under the terms of his driving license, and reserved all rights. cc": "",
        "by and by": "",
    }
    rows = numbered(
        [
            *expected_labels,
            *[text for _, text in read_input_rows(data_dir, "documents")],
        ]
    )

    def build_expected_row(doc_id, text):
        words = split_alphanumeric_words(text)
        phrases = [(phrase.split(), label) for phrase, label in KEY_PHRASES.items()]
        matches = {
            pos: label
            for pos in range(len(words))
            for ngram, label in phrases
            if words[pos : pos + len(ngram)] == ngram
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    result = queries.license_labels(spark, write_tables(tmp_path, documents=rows))
    assert_rows(
        result.drop("labels", "score"), [build_expected_row(*row) for row in rows]
    )
    labeled_rows = (
        result.filter(f"doc_id < {len(expected_labels)}")
        .distinct()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in labeled_rows] == list(expected_labels.values())
    assert [row.score for row in labeled_rows] == [18 / 19, 1, 1, 1, 0, 0]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(create_df(spark, []), {"?!": "none"})
