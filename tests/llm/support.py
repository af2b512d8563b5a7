"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "document digest score spans overlap fingerprint component lines dropped_lines held_out payload vector rank "
    "value count prediction tokens ids findings shard further a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "x",
    "12 34",
    "\x00 nul \x1f\x7f",
    "İSTANBUL ΟΔΟΣ Straße ǅ",
    "e\u0301 😀😀 中文字 no\u00a0break\u0085",
    "windows\r\nline ends\r\n",
    "a" * 30_000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve da"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def numbered(texts: list) -> list[tuple]:
    """Return ``(id, text)`` rows, appending edge cases, a very long text, a duplicate row and a row with a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(0, 60_000)]))
    return [*rows, rows[0], (None, "a text without an id")]


def table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from leading column values, fill the rest with nulls and append ``CLASHING_COLUMNS``."""
    result = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )
    for column in CLASHING_COLUMNS:
        result = result.append_column(
            column, pa.array([column] * len(rows), pa.string())
        )
    return result


def create_df(spark, rows: list[tuple], table_name: str = "documents") -> DataFrame:
    return spark.createDataFrame(table(table_name, rows)).coalesce(2)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_input_rows(
    data_dir: Path, table_name: str, num_columns: int = 2
) -> list[tuple]:
    rows = pq.read_table(
        data_dir / "sf0.01" / f"{table_name}.parquet",
        columns=SCHEMAS[table_name].names[:num_columns],
    )
    return [tuple(row.values()) for row in rows.to_pylist()]


def assert_rows(actual_df: DataFrame, expected_rows: list[tuple]) -> None:
    actual = Counter(map(tuple, actual_df.collect()))
    expected = Counter(expected_rows)
    assert not (actual - expected) and not (
        expected - actual
    ), f"unexpected {actual - expected}, missing {expected - actual}"[:3000]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
