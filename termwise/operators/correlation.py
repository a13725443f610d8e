"""Pairwise Pearson correlation, computed over the rows where both columns are non-null.

Spark ML's correlation does not support pairwise deletion of nulls, and one SQL aggregate per pair
does hundreds of updates per row. Instead, each task reduces its partition to a few matrices using
matrix products, and Spark merges these partial aggregates (Chan, Golub and LeVeque, 1979).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from termwise.functions.codes import quoted
from termwise.session import pickle_module_by_value
from termwise.sources.scratch import create_literal_table

pickle_module_by_value(__name__)


class _PairwiseStats(NamedTuple):
    """Square matrices whose entry (a, b) is a statistic of column a over the rows where b is also non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of columns. The correlation is null if either column is constant."""
    values_df = df.selectExpr(*[f"CAST({quoted(name)} AS DOUBLE)" for name in columns])
    fields_ddl = ", ".join(
        f"{field}_{side} double" for field in _PairwiseStats._fields for side in "ab"
    )
    partials_df = values_df.mapInArrow(
        _summarise_task, f"pair int, {fields_ddl}"
    ).filter("n_a > 0")

    pair_window = Window.partitionBy("pair")
    for side in "ab":
        overall_mean = F.sum(expr(f"n_a * mean_{side}")).over(pair_window) / F.sum(
            "n_a"
        ).over(pair_window)
        partials_df = partials_df.withColumn(
            f"offset_{side}", col(f"mean_{side}") - overall_mean
        )
    merged_df = partials_df.groupBy("pair").agg(
        expr("CAST(sum(n_a) AS BIGINT) AS pair_count"),
        expr("sum(products_a + n_a * offset_a * offset_b) AS products"),
        expr(
            "sum(squares_a + n_a * offset_a * offset_a) * sum(squares_b + n_a * offset_b * offset_b) AS squares"
        ),
        expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
    )
    pairs = [(index, *names) for index, names in enumerate(product(columns, repeat=2))]
    pairs_df = create_literal_table(
        df.sparkSession, pairs, "pair int, column_a string, column_b string"
    )
    return pairs_df.join(merged_df, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_count, 0) AS pair_count",
        "IF(both_vary AND squares > 0, greatest(-1D, least(1D, products / sqrt(squares))), NULL) AS correlation",
    )


def _summarise_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = (_summarise_batch(batch) for batch in batches if batch.num_rows)
    first = next(summaries, None)
    if first is None:
        return
    stats = reduce(_merge, summaries, first)
    columns = {"pair": np.arange(stats.n.size, dtype=np.int32)}
    for field, matrix in stats._asdict().items():
        columns |= {f"{field}_a": matrix.ravel(), f"{field}_b": matrix.T.ravel()}
    yield pa.RecordBatch.from_pydict(columns)


def _summarise_batch(batch: pa.RecordBatch) -> _PairwiseStats:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    n = weights @ weights.T
    # Centre each column on its mean to avoid catastrophic cancellation in the sums of squares.
    column_means = (np.nansum(values, axis=1) / np.maximum(n.diagonal(), 1))[:, None]
    centred = np.where(not_null, values - column_means, 0.0)
    mean = centred @ weights.T / np.maximum(n, 1)

    def pairwise_extrema(ufunc: np.ufunc, initial: float) -> np.ndarray:
        overall = ufunc.reduce(values, axis=1, initial=initial)
        return np.column_stack(
            [
                (
                    overall
                    if mask.all()
                    else ufunc.reduce(values[:, mask], axis=1, initial=initial)
                )
                for mask in not_null
            ]
        )

    return _PairwiseStats(
        n=n,
        mean=column_means + mean,
        squares=(centred * centred) @ weights.T - n * mean * mean,
        products=centred @ centred.T - n * mean * mean.T,
        low=pairwise_extrema(np.fmin, np.inf),
        high=pairwise_extrema(np.fmax, -np.inf),
    )


def _merge(first: _PairwiseStats, second: _PairwiseStats) -> _PairwiseStats:
    n = first.n + second.n
    delta = second.mean - first.mean
    weight = second.n / np.maximum(n, 1)
    return _PairwiseStats(
        n=n,
        mean=first.mean + delta * weight,
        squares=first.squares + second.squares + delta * delta * first.n * weight,
        products=first.products + second.products + delta * delta.T * first.n * weight,
        low=np.minimum(first.low, second.low),
        high=np.maximum(first.high, second.high),
    )
