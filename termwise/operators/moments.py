"""Means and standard deviations of many columns in a single pass."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from termwise.functions.codes import quoted


class Moments(NamedTuple):
    """A column's mean, population standard deviation and fraction of non-null rows."""

    mean: float
    std: float
    filled_share: float


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with its ``position`` in ``columns`` and its ``value``.

    Grouping by position keeps the plan small, whereas one aggregate per column would be too wide
    for code generation. Map-side aggregation means the unpivoted rows are never shuffled individually.
    """
    values_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    return df.selectExpr(
        *map(quoted, id_cols), f"posexplode(array({values_sql})) AS (position, value)"
    )


def stable_mean(expr: str) -> Column:
    """Return the mean of a SQL expression, with no rounding error when the values are constant."""
    return F.expr(f"IF(min({expr}) = max({expr}), min({expr}), avg({expr}))")


def stable_stddev(expr: str) -> Column:
    """Return the population standard deviation of a SQL expression, exactly 0 when the values are constant."""
    return F.expr(f"IF(min({expr}) = max({expr}), 0D, stddev_pop({expr}))")


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: Column
) -> dict[object, dict[str, Moments]]:
    """Compute column moments per value of a low-cardinality grouping column. All-null columns are omitted."""
    summary = unpivot_columns(
        df.withColumn("_group", group_col), columns, ["_group"]
    ).groupBy("_group", "position")
    summary = summary.agg(
        stable_mean("value"), stable_stddev("value"), F.expr("count(value) / count(*)")
    )
    moments_by_group: dict[object, dict[str, Moments]] = defaultdict(dict)
    for key, position, mean, std, non_null_rate in summary.collect():
        if mean is not None:
            moments_by_group[key][columns[position]] = Moments(mean, std, non_null_rate)
    return moments_by_group


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column that has at least one non-null value."""
    return compute_moments_by_group(df, columns, lit(0))[0]
