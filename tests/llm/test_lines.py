"""Test line template deduplication against a pure-Python reference. All texts, names and addresses are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    assert_rows,
    create_df,
    read_input_rows,
    numbered,
    generate_text,
    write_tables,
)
from wardbook.llm import queries
from wardbook.llm.lines import TemplateTree, deduplicate_lines, drop_recurring_lines


def get_line_shape(line: str, tree: TemplateTree) -> tuple | None:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = [" " if re.search("[0-9@]|://", token) else token for token in tokens]
    tokens = tuple(tokens if set(masked) == {" "} else masked)
    fields = tuple(enumerate(tokens[tree.leading_tokens :]))
    return ((len(tokens), tokens[: tree.leading_tokens]), fields) if tokens else None


def reference_deduplicate_lines(rows: list[tuple], tree: TemplateTree) -> list[tuple]:
    shapes = {
        line: get_line_shape(line, tree)
        for _, text in rows
        for line in (text or "").split("\n")
    }
    support = Counter(
        (leaf, field)
        for leaf, fields in set(shapes.values()) - {None}
        for field in fields
    )

    def get_template(line: str) -> tuple:
        leaf, fields = shapes[line]
        min_fields = (
            math.ceil(round((len(fields) + tree.leading_tokens) * tree.similarity, 9))
            - tree.leading_tokens
        )
        min_support = (
            sorted([support[leaf, field] for field in fields])[-min_fields]
            if min_fields > 0
            else math.inf
        )
        return leaf, tuple(
            field for field in fields if support[leaf, field] >= min_support
        )

    texts_by_template = defaultdict(dict)
    for _, text in sorted(
        rows, key=lambda row: -math.inf if row[0] is None else row[0]
    ):
        for line in filter(shapes.get, (text or "").split("\n")):
            texts_by_template[get_template(line)][text] = None

    def should_keep(line: str, text: str) -> bool:
        texts = texts_by_template[get_template(line)] if shapes[line] else {}
        return len(texts) < tree.min_documents or (
            tree.keep_first and text == next(iter(texts))
        )

    return [
        (
            n,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(line, text)),
        )
        for n, text in rows
    ]


def test_generalizes_variable_fields_and_preserves_prose(spark):
    names = "ann bob cyd dee eve fay".split()
    bodies = [f"{generate_text(n, 9)}\n\n{generate_text(n + 50, 9)}" for n in range(6)]
    texts = [
        f"Updated 2024-0{n + 1}-01 via https://example.org/{name}\n{body}\n"
        f"Posted by {name} in the forum about {name}s today"
        for n, (name, body) in enumerate(zip(names, bodies))
    ]
    unchanged_texts = (
        ["copied page"] * 9 + ["refrain\n" * 9] + [f"{n} {n + 1}" for n in range(9)]
    )
    rows = list(enumerate(texts + unchanged_texts))
    result = deduplicate_lines(create_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == bodies + unchanged_texts
    assert [row.dropped_lines for row in result] == [[0, 4]] * 6 + [[]] * len(
        unchanged_texts
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_deduplicates_long_lines_with_scattered_variables_within_similarity_threshold(
    spark, keep_first
):
    def generate_line(name: str, num_tokens: int, num_variables: int) -> str:
        tokens = generate_text(num_tokens + num_variables, num_tokens).split()
        for n in range(num_variables):
            tokens[2 + n * (num_tokens - 2) // num_variables] = name
        return " ".join(tokens)

    sizes = [(100, 5), (100, 30), (100, 31), (20_000, 500)]
    names = "ann bob cyd dee eve fay".split()
    rows = [
        (n, "\n".join(generate_line(name, *size) for size in sizes))
        for n, name in enumerate(names)
    ]
    tree = TemplateTree(keep_first=keep_first)
    result = deduplicate_lines(create_df(spark, rows), tree).orderBy("doc_id").collect()
    assert [row.dropped_lines for row in result] == [
        [] if keep_first else [0, 1, 3]
    ] + [[0, 1, 3]] * 5
    assert [(row.doc_id, row.text) for row in result] == reference_deduplicate_lines(
        rows, tree
    )


@pytest.mark.parametrize(
    "tree", [TemplateTree(1, 0.6, 3, keep_first=True), TemplateTree(2, 0.5, 4)]
)
def test_matches_reference_on_random_lines(spark, tree):
    rng = random.Random(1)

    def generate_line() -> str:
        return rng.choice([" ", "\t "]).join(
            rng.choices([*"abcdefg", "é", "7", "x1"], k=rng.randint(0, 7))
        )

    rows = numbered(
        [
            rng.choice(["\n", "\r\n"]).join(generate_line() for _ in range(8))
            for _ in range(250)
        ]
    )
    expected = reference_deduplicate_lines(rows, tree)
    assert expected != rows
    assert_rows(
        deduplicate_lines(create_df(spark, rows), tree).select("doc_id", "text"),
        expected,
    )


def test_matches_reference_on_sample_documents(spark, tmp_path, data_dir):
    rows = numbered([text for _, text in read_input_rows(data_dir, "documents")])
    result = queries.texts_without_boilerplate(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert_rows(
        result.select("doc_id", "text"),
        reference_deduplicate_lines(rows, TemplateTree()),
    )


def test_filter_drops_only_documents_that_are_entirely_boilerplate(spark):
    rows = [
        (1, "menu\nown words"),
        (2, "menu\n \nmenu"),
        (3, None),
        (4, ""),
        (1, "other text\nsame id"),
    ]
    documents = create_df(spark, rows)
    filtered_df = drop_recurring_lines(documents, TemplateTree(min_documents=2))
    assert filtered_df.columns == documents.columns
    expected = [(1, "own words"), (3, None), (4, ""), (1, "other text\nsame id")]
    assert_rows(
        filtered_df.select("doc_id", "text", "lines", "document"),
        [(*row, "lines", "document") for row in expected],
    )
