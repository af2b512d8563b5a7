"""Test the FM-index and benchmark decontamination against brute-force scans. All texts are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_rows,
    create_df,
    read_input_rows,
    numbered,
    split_alphanumeric_words,
    generate_text,
    sha256,
    write_tables,
)
from wardbook.llm import queries
from wardbook.llm.decontamination import (
    Benchmark,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from wardbook.llm.fm_index import FMIndex, suffix_array

SYMBOLS = st.integers(1, 3)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(SYMBOLS, max_size=200),
    st.lists(SYMBOLS, min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(sequence, phrase, sample_rate):
    symbols = [*sequence, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )
    index = FMIndex(np.array(symbols), sample_rate)
    pattern = np.array([symbol if symbol in symbols else -1 for symbol in phrase])
    length = np.array([len(phrase)])
    (first,), (count,) = index.search(pattern, length, length)
    expected = [
        pos for pos in range(len(symbols)) if symbols[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(first + np.arange(count))) == expected


def test_benchmark_overlap_matches_brute_force_ngram_scan(spark, tmp_path, data_dir):
    passage = generate_text(7, 25).split()
    rng = random.Random(2)
    items = [
        *read_input_rows(data_dir, "benchmark"),
        (100, " ".join(passage)),
        (99, " ".join(passage[5:16])),
        (99, "Short, ITEM!"),
        (101, "a a a"),
        (102, "straße ǅ"),
        (None, "nameless item"),
        (103, None),
        (104, " ?! "),
        *[
            (200 + n, " ".join(rng.choices("xy", k=rng.randint(7, 13))))
            for n in range(8)
        ],
    ]
    texts = [
        "Before " + ",\n".join(passage).upper() + " after, short item",
        " ".join(passage[:9]),
        " ".join(passage[9:18]),
        "a " * 5000 + "b a a nameless item",
        *[" ".join(rng.choices("xy", k=80)) for _ in range(30)],
        *[text for _, text in read_input_rows(data_dir, "documents")],
    ]
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for pos in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[pos : pos + 10])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    first_words = {ngram[0] for ngram in item_ids_by_ngram}

    def build_expected_row(doc_id, text):
        words = split_alphanumeric_words(text)
        hit_positions = set()
        item_ids = set()
        for pos in (pos for pos, word in enumerate(words) if word in first_words):
            for ngram in item_ids_by_ngram.keys() & {
                tuple(words[pos : pos + length]) for length in lengths
            }:
                hit_positions.update(range(pos, pos + len(ngram)))
                item_ids |= item_ids_by_ngram[ngram] - {None}
        return (
            doc_id,
            len(words),
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(hit_positions),
        )

    rows = numbered(texts)
    result = queries.benchmark_overlap(
        spark, write_tables(tmp_path, documents=rows, benchmark=items)
    )
    assert_rows(result, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_bytes": 40, "shard_bytes": 1}],
    ids=["one pass", "several passes"],
)
def test_merges_and_removes_spans_by_code_point_offset(spark, limits):
    items = create_df(
        spark,
        [
            (1, "one two three"),
            (2, "three four"),
            (3, "five"),
            (10, "é 😀"),
            (5, "two"),
        ],
        "benchmark",
    )
    benchmark = Benchmark(items, window=3, **limits)
    documents = create_df(
        spark,
        [(1, "😀é: One two, three four-five! keep é 😀"), (2, "clean"), (3, None)],
    )
    contaminated_row = (
        find_contamination(documents, benchmark).filter("doc_id = 1").first()
    )
    assert contaminated_row["items"] == ["1", "10", "2", "3", "5"]
    assert list(map(tuple, contaminated_row.spans)) == [(1, 6, 4, 28), (7, 9, 35, 38)]
    cleaned_df = remove_contaminated_spans(documents, benchmark)
    assert cleaned_df.columns == documents.columns
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "😀é: ! keep "), (2, "clean"), (3, None)],
    )


def test_drops_only_contaminated_rows(spark):
    documents = create_df(
        spark, [(1, "the secret answer"), (2, "the answer"), (3, None)]
    )
    filtered_df = drop_contaminated(
        documents, Benchmark(create_df(spark, [(1, "Secret answer")], "benchmark"))
    )
    assert filtered_df.collect() == documents.filter("doc_id > 1").collect()
    assert (
        drop_contaminated(
            documents, Benchmark(create_df(spark, [], "benchmark"))
        ).count()
        == 3
    )
