"""Data profiling for feature tables before model training."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
)
from pyspark.sql.types import FractionalType, NumericType

from termwise.functions.codes import quoted
from termwise.operators.moments import stable_mean, stable_stddev, unpivot_columns
from termwise.operators.ranking import with_running_totals
from termwise.operators.skew import repeat_rows
from termwise.sources.scratch import create_literal_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
MAX_CATEGORIES = 20


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def approx_quartiles(value_col: str, accuracy: int) -> list[Column]:
    """Return aggregates for ``q25``, ``q50`` and ``q75`` with a relative rank error of at most 1/``accuracy``."""
    estimates = percentile_approx(value_col, list(QUARTILES.values()), accuracy)
    return [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(QUARTILES)
    ]


def count_row_nulls(df: DataFrame) -> Column:
    """Count the nulls in each row, treating NaN as null."""
    exprs = [
        f"nanvl({quoted(name)}, NULL)" if dtype == "double" else quoted(name)
        for name, dtype in df.dtypes
    ]
    return F.expr(" + ".join(f"CAST({expr} IS NULL AS BIGINT)" for expr in exprs))


def describe(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    Quartiles interpolate between the two values around position ``p * (n - 1)``. They are derived from
    cumulative counts of the distinct values, so no task ever holds an entire column.
    """
    columns = numeric_columns(df)
    counts_df = (
        unpivot_columns(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(count("*").alias("n"))
    )
    totals_df = with_running_totals(
        counts_df.withColumn("sum", F.expr("value * n")),
        ["position"],
        ["value"],
        ["n", "sum"],
    )

    def quantile(probability: float) -> Column:
        rank = f"{probability}D * (n_total - 1)"
        lower, upper = (
            f"max(IF(n_before <= {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")

    summary_df = totals_df.groupBy("position").agg(
        F.sum("n").alias("value_count"),
        F.expr("max(sum_total / n_total) AS mean"),
        F.expr(
            "sqrt(try_divide(sum(n * pow(value - sum_total / n_total, 2)), sum(n) - 1)) AS std"
        ),
        F.min("value").alias("minimum"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max("value").alias("maximum"),
    )
    return _reindex_by_columns(columns, summary_df).fillna(0, "value_count")


def describe_approx(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute each numeric column's count, min, max and approximate quartiles in one pass with bounded memory."""
    columns = numeric_columns(df)
    summary_df = (
        unpivot_columns(df, columns)
        .groupBy("position")
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("minimum"),
            *approx_quartiles("value", accuracy),
            F.max("value").alias("maximum"),
        )
    )
    return _reindex_by_columns(columns, summary_df).fillna(0, "value_count")


def means_by(df: DataFrame, group_col: str) -> DataFrame:
    """Group by ``group_col`` and compute the count and mean of all other numeric columns."""
    columns = numeric_columns(df, exclude=[group_col])
    summary = unpivot_columns(df, columns, [group_col]).groupBy(group_col, "position")
    summary = summary.agg(
        count("value").alias("value_count"), avg("value").alias("mean")
    )
    return summary.select(group_col, _name_at_position(columns), "value_count", "mean")


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and null rate of each column."""
    counts_sql = ", ".join(f"count(*) - count({quoted(name)})" for name in df.columns)
    totals_df = df.selectExpr(
        f"array({counts_sql}) AS null_counts", "count(*) AS row_count"
    )
    exploded_df = totals_df.selectExpr(
        "posexplode(null_counts) AS (position, null_count)", "row_count"
    )
    return exploded_df.select(
        _name_at_position(df.columns),
        "null_count",
        try_divide("null_count", "row_count").alias("null_rate"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``students`` in each ``category`` of each column. Null is treated as its own category."""
    values_sql = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    exploded_df = df.selectExpr(
        f"posexplode(array({values_sql})) AS (position, category)"
    )
    counts_df = exploded_df.groupBy("position", "category").agg(
        count("*").alias("students")
    )
    return counts_df.select(_name_at_position(columns), "category", "students")


def histogram(
    df: DataFrame, by: Sequence[str], value_col: Column, width: int
) -> DataFrame:
    """Count each group's ``students`` per ``bin`` of a low-cardinality integer column.

    Bins start at the group's minimum and cover ``lo <= value < hi``; the last bin also includes ``hi``.
    Empty bins are included, and are generated across multiple tasks if an outlier creates many of them.
    """
    counts_df = (
        df.groupBy(*by, value_col.cast("long").alias("value"))
        .count()
        .filter("value IS NOT NULL")
    )
    groups_df = counts_df.groupBy(*by).agg(
        F.expr("sort_array(collect_list(struct(value, count))) AS counts")
    )

    def bin_index_sql(expr: str) -> str:
        return f"greatest(least({expr}, element_at(counts, -1).value - 1) - counts[0].value, 0) DIV {width:d} + 1"

    values_df = groups_df.select("*", posexplode("counts").alias("place", "entry"))
    bin_groups = values_df.groupBy(
        *by,
        F.expr("counts[0].value AS lowest"),
        F.expr(f"{bin_index_sql('entry.value')} AS occupied"),
    )
    # The first and last bins are never empty, so each non-empty bin can generate the empty bins preceding it.
    non_empty_df = bin_groups.agg(
        F.sum("entry.count").alias("count"),
        F.expr(
            f"min(IF(place = 0, 0, {bin_index_sql('get(counts, place - 1).value')})) AS previous"
        ),
    )
    all_bins_df = repeat_rows(
        non_empty_df.withColumn("bins", F.expr("occupied - previous")), "bins", "step"
    )
    return all_bins_df.withColumn("bin", F.expr("previous + step")).selectExpr(
        *map(quoted, by),
        "CAST(bin AS INT) AS bin",
        f"lowest + (bin - 1) * {width:d} AS lo",
        f"lowest + bin * {width:d} AS hi",
        "IF(bin = occupied, count, 0) AS students",
    )


def compute_drift(
    df: DataFrame, columns: Sequence[str], is_current: Column
) -> DataFrame:
    """Compare each column's mean and null rate between the current rows and the remaining (training) rows.

    ``shift`` is the change in the mean, in population standard deviations of the training values.
    """
    train_value = "IF(current, NULL, value)"
    current_value = "IF(current, value, NULL)"
    summary_df = (
        unpivot_columns(df.withColumn("current", is_current), columns, ["current"])
        .groupBy("position")
        .agg(
            stable_mean(train_value).alias("train_mean"),
            stable_mean(current_value).alias("current_mean"),
            F.expr(
                "avg(CAST(value IS NULL AS INT)) FILTER (WHERE NOT current) AS train_null_rate"
            ),
            F.expr(
                "avg(CAST(value IS NULL AS INT)) FILTER (WHERE current) AS current_null_rate"
            ),
            try_divide(
                stable_mean(current_value) - stable_mean(train_value),
                stable_stddev(train_value),
            ).alias("shift"),
        )
    )
    return _reindex_by_columns(columns, summary_df)


def infer_column_roles(
    df: DataFrame,
    target: str,
    ignored: Collection[str],
    forced_numeric: Collection[str],
) -> DataFrame:
    """Classify each column as ``target``, ``ignored``, ``numeric`` or ``categorical``.

    Fractional columns are numeric. String and integer columns are categorical if their
    exact distinct count is at most 20.
    """
    missing_cols = {target, *ignored, *forced_numeric} - set(df.columns)
    if missing_cols:
        raise ValueError(f"no such columns: {sorted(missing_cols)}")
    discrete_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, FractionalType)
    ]

    def get_declared_role(name: str) -> str | None:
        if name == target:
            return "target"
        if name in ignored:
            return "ignored"
        return (
            "numeric" if name in forced_numeric or name not in discrete_cols else None
        )

    declared_df = create_literal_table(
        df.sparkSession,
        [(name, name in discrete_cols, get_declared_role(name)) for name in df.columns],
        "column_name string, counted boolean, role string",
    )
    cardinality_df = (
        value_counts(df, discrete_cols)
        .groupBy("column_name")
        .agg(count("category").alias("found"))
    )
    return declared_df.join(cardinality_df, "column_name", "left").selectExpr(
        "column_name",
        "IF(counted, coalesce(found, 0), NULL) AS distinct_values",
        f"coalesce(role, IF(found > {MAX_CATEGORIES}, 'numeric', 'categorical')) AS role",
    )


def _name_at_position(columns: Sequence[str]) -> Column:
    return lit(list(columns))[col("position")].alias("column_name")


def _reindex_by_columns(columns: Sequence[str], summary_df: DataFrame) -> DataFrame:
    """Replace ``position`` with ``column_name`` and add a row of nulls for each column without a summary."""
    names_df = create_literal_table(
        summary_df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return names_df.join(summary_df, "position", "left").drop("position")
