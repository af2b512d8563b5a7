"""Test queries that can be fully expressed in SQL against DuckDB."""

import duckdb
import pytest

from tests.llm.support import SCHEMAS, assert_rows
from wardbook.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap,
            statements.BENCHMARK_OVERLAP_SQL,
            id="benchmark overlap",
        ),
        pytest.param(
            queries.best_matching_embeddings,
            statements.BEST_MATCHING_EMBEDDINGS_SQL,
            id="embeddings",
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    input_dir = data_dir / "sf0.01"
    result_df = query(spark, str(input_dir))
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{input_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
