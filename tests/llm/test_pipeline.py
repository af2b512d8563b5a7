"""Test the pipeline end to end and every query on empty tables. All documents are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import SCHEMAS, assert_rows, generate_text, write_tables
from wardbook.llm import queries
from wardbook.scratch import materialize


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    question = generate_text(100, 20)
    page = generate_text(101, 4000)
    clean_texts = {n: generate_text(n, 150) for n in range(1, 13)}
    texts = {
        **{n: f"{text}\nsuka mine {n} lota" for n, text in clean_texts.items()},
        20: None,
        21: "1234 5678",
        22: "совсем другой язык, которого никто не знает",
        30: page,
        31: page,
        32: page + " ka",
        40: f"{generate_text(102, 80)} {question.upper()} {generate_text(103, 80)}",
    }
    rows = [
        (n, text, "one" if n < 20 else None, "web", len(text or ""))
        for n, text in texts.items()
    ]
    input_dir = write_tables(
        tmp_path, documents=rows + rows[2:3], benchmark=[(1, question)]
    )

    docs_df = queries.read_table(spark, input_dir, "documents")
    columns, input_ids, removed_by_stage = (
        docs_df.columns,
        [row[0] for row in rows + rows[2:3]],
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.columns == columns
        output_ids = [row.doc_id for row in docs_df.collect()]
        removed_by_stage.append(
            {n for n in input_ids if input_ids.count(n) > output_ids.count(n)}
        )
        input_ids = output_ids
    assert removed_by_stage == [{20, 21, 22}, set(), {3, 31, 32}, {40}]

    expected_texts = clean_texts | {1: texts[1], 30: page}
    expected = [
        (n, text, "one" if n < 20 else None, "web", len(text))
        for n, text in expected_texts.items()
    ]
    assert_rows(docs_df.select(*SCHEMAS["documents"].names), expected)
    encoded_rows = (
        corpus_pipeline.encode(spark, docs_df, input_dir).orderBy("doc_id").collect()
    )
    assert (
        corpus_pipeline.run(spark, input_dir).orderBy("doc_id").collect()
        == encoded_rows
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded_rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.archived_pages,
        queries.document_languages,
        queries.benchmark_overlap,
        queries.language_model_scores,
        queries.best_matching_embeddings,
        queries.token_digests,
        queries.license_labels,
        queries.texts_without_boilerplate,
        queries.near_duplicate_groups,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.benchmark_overlap,
        queries.language_model_scores,
        queries.token_digests,
        queries.license_labels,
        queries.texts_without_boilerplate,
        queries.near_duplicate_groups,
    ],
)
def test_query_preserves_rows_when_all_text_is_null_or_empty(spark, tmp_path, query):
    input_dir = write_tables(
        tmp_path, documents=[(1, None), (2, "")], benchmark=[(1, "some item")]
    )
    assert sorted(row.doc_id for row in query(spark, input_dir).collect()) == [1, 2]
