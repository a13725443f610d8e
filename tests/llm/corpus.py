"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from termwise.sources.scratch import create_literal_table
from tests.support import SPARK_TYPES, assert_same_rows

TEXT, NUMBER = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": NUMBER,
            "text": TEXT,
            "lang": TEXT,
            "source": TEXT,
            "n_chars": NUMBER,
        }
    ),
    "pages": pa.schema({"page_id": NUMBER, "url": TEXT, "html": TEXT}),
    "benchmark": pa.schema({"item_id": NUMBER, "text": TEXT}),
    "labels": pa.schema({"doc_id": NUMBER, "toxic": pa.int32()}),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345",
    "課程 😀 İß\x00 é",
    "a" * 200_000,
    "so " * 100_000,
]


def generate_text(
    seed: object, num_words: int = 60, alphabet: str = "abcdefghij"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, texts: dict[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return create_literal_table(spark, rows, "doc_id long, text string").coalesce(3)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are empty; omitted trailing columns are null."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same types and rows as a DuckDB query, for the columns the query returns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        actual_df = result_df.select(*expected.columns)
        assert [dtype for _, dtype in actual_df.dtypes] == [
            SPARK_TYPES[str(dtype)] for dtype in expected.types
        ]
        assert_same_rows(actual_df, expected.fetchall())
