"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from termwise import Season
from termwise.models.preparation import input_columns
from termwise.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_: object, **__: object) -> None:
    """Raise ``Stopped``. Patch a function with this to simulate a job being killed at that call."""
    raise Stopped


def mark_query(
    query: Callable[..., DataFrame], on: str = "sample_dir"
) -> pytest.MarkDecorator:
    """Mark a test so that the ``run`` fixture provides the result of ``query`` for the dataset named by ``on``."""
    return pytest.mark.runs(query=query, on=on)


def get_term_order(term: str) -> int:
    """Return the ``term_order`` value for a well-formed term code."""
    year, season = int(term[:4]), term[4:6].upper()
    return year * 100 + {"SP": 3, "SU": 101, "FA": 102}[season]


def make_enrolment(
    student_id: str, term: str, **overrides: object
) -> dict[str, object]:
    """Build a ``student_terms`` row from cohort-eligible defaults and any ``overrides``."""
    return {
        "student_id": student_id,
        "term": term,
        "term_order": (
            overrides["term_order"]
            if "term_order" in overrides
            else get_term_order(term)
        ),
        "enrolled": "Yes",
        "instructional_area": "Semester Credit",
        "early_college": "No",
        "gpa_cumulative": 3.0,
        "retention_status": "Continuing",
        "home_college": "HW",
        "declared_degree": "AA",
        "athletic_indicator": "No",
        "academic_plan": "General",
        **overrides,
    }


def to_load_log_row(row: Mapping | Sequence, loaded_at: datetime) -> Mapping | Sequence:
    """Convert a source row to a load log row by adding its load timestamp."""
    return (
        {**row, "loaded_at": loaded_at}
        if isinstance(row, Mapping)
        else (*row, loaded_at)
    )


def append_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append rows to a table as a new Parquet file."""
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_path = Path(data_dir) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        table_path / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all source tables to ``data_dir``, creating empty tables for any that are omitted."""
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_reordered_copy(data_dir: str, output_dir: Path) -> str:
    """Copy each table with its rows reordered and split across three files."""
    for table_name in SCHEMAS:
        rows = read_rows(data_dir, table_name)[::-1]
        for part in range(3):
            append_rows(output_dir, table_name, rows[part::3])
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each source table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        table_path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_name)
    return connection


def query_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query over the tables in ``data_dir`` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""

    def sort_rows(rows: Iterable[Sequence] | DataFrame) -> list[tuple]:
        tuples = [
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]
        return sorted(
            tuples,
            key=lambda row: [
                repr(round(v, 7) + 0 if isinstance(v, float) else v) for v in row
            ],
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected, strict=False)
        if not all(map(values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (found, expected): {mismatches[0]}"
    assert [len(row) for row in actual] == [len(row) for row in expected]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match those of a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(result_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the area under the ROC curve from the rank sum of the positives."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with unit L2 penalty and return the coefficients, then the unpenalized intercept."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T
            @ (design_matrix * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def assert_comparable_to_baseline(
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    season: Season,
    score_col: str = "score_1",
) -> None:
    """Assert that held-out AUC is close to or better than a logistic regression baseline on the same features."""
    tolerance = 0.03 if len(train_df) >= 10_000 else 0.06
    feature_cols = input_columns(season)
    weights = fit_logistic(
        train_df[feature_cols].to_numpy(), train_df.retained.to_numpy()
    )
    assert test_df[score_col].between(0, 1).all()
    assert (
        auc(test_df.retained, test_df[score_col])
        > auc(test_df.retained, test_df[feature_cols] @ weights[:-1]) - tolerance
    )
