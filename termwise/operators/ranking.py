"""Exact running totals, row numbers and percentiles without a window over an entire group.

A standard window sends each group to a single task, and there are only a few colleges. These
operators split each group into ordered slices and aggregate each slice independently, so only
the per-slice totals are combined in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    spark_partition_id,
    when,
)

from termwise.operators.skew import (
    hot_key_condition,
    join_group_summary,
    lookup_join,
    repeat_rows,
)
from termwise.sources.scratch import materialize

SLICE = "_slice"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    slice_expr: Column | None = None,
) -> DataFrame:
    """Add ``<measure>_before``, the sum over the group's preceding rows, and ``<measure>_total``.

    Args:
        df: One row per group and ``order_by`` value. Pre-aggregate ties to avoid skew.
        group_by: The grouping columns. Null is a valid group key. If empty, the whole table is one group.
        order_by: The columns to sort by, ascending with nulls first.
        measures: The non-null numeric columns to sum.
        slice_expr: By default the rows are range-partitioned and materialized, which gives balanced slices for any
            distribution. An evenly distributed expression that is non-decreasing in ``order_by`` skips that step.
    """
    if slice_expr is None:
        sliced = materialize(
            df.repartitionByRange(*group_by, *order_by).withColumn(
                SLICE, spark_partition_id()
            )
        )
    else:
        sliced = df.withColumn(SLICE, slice_expr)

    def sum_preceding(
        name: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(name).over(window), lit(0))

    slice_sums = sliced.groupBy(*group_by, SLICE).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets = slice_sums.select(
        *group_by,
        SLICE,
        *[
            sum_preceding(name, group_by, [SLICE]).alias(f"_{name}_offset")
            for name in measures
        ],
        *[
            F.sum(name).over(Window.partitionBy(*group_by)).alias(f"{name}_total")
            for name in measures
        ],
    )
    local_sums = sliced.withColumns(
        {
            f"{name}_before": sum_preceding(name, [*group_by, SLICE], order_by)
            for name in measures
        }
    )
    global_sum_exprs = {
        f"{name}_before": col(f"{name}_before") + col(f"_{name}_offset")
        for name in measures
    }
    joined = join_group_summary(local_sums, offsets, [*group_by, SLICE]).withColumns(
        global_sum_exprs
    )
    return joined.drop(SLICE, *[f"_{name}_offset" for name in measures])


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    slice_expr: Column | None = None,
) -> DataFrame:
    """Add a 0-based row index within each of a few large groups. ``order_by`` must be unique within a group."""
    running_counts = with_running_totals(
        df.withColumn("_rows", lit(1)), group_by, order_by, ["_rows"], slice_expr
    )
    return running_counts.select(*df.columns, col("_rows_before").alias(output_col))


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each of many groups. Duplicate rows get consecutive numbers.

    Most groups use a standard window. Hot-key rows are collapsed to counts, numbered in slices and re-expanded.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .cast("long")
    )
    is_hot = hot_key_condition(df, group_by)
    if is_hot is None:
        return df.withColumn(output_col, row_number)
    full_order = [
        *order_by,
        *[column for column in df.columns if column not in (*group_by, *order_by)],
    ]
    hot_counts = df.filter(is_hot).groupBy(*df.columns).agg(count("*").alias("_rows"))
    expanded = repeat_rows(
        with_running_totals(hot_counts, group_by, full_order, ["_rows"]),
        "_rows",
        "_copy",
    )
    numbered = expanded.select(
        *df.columns, (col("_rows_before") + col("_copy")).alias(output_col)
    )
    return df.filter(~is_hot).withColumn(output_col, row_number).union(numbered)


def average_percentile(
    lower_count: Column, tie_count: Column, group_size: Column
) -> Column:
    """Return the average rank of ``tie_count`` tied rows above ``lower_count`` rows, divided by the group size."""
    return (lower_count + (tie_count + 1) / 2) / group_size


def score_percentiles(
    df: DataFrame, group_by: Sequence[str], score_col: str
) -> DataFrame:
    """Return one row per group and distinct score, with its ``students`` count and ``percentile``."""
    counts = (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_by, score_col)
        .agg(count("*").alias("students"))
    )
    totals = with_running_totals(counts, group_by, [score_col], ["students"])
    percentile = average_percentile(
        col("students_before"), col("students"), col("students_total")
    )
    return totals.select(
        *group_by, score_col, "students", percentile.alias("percentile")
    )


def with_percentile(
    df: DataFrame, group_by: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add each row's percentile rank: its ascending rank in the group, ties averaged, divided by the group size.

    Rows with a null score are not ranked. They get null, as do rows with a null in ``group_by``.
    The input is read twice, so it should be materialized. Scores with four decimals have at most 10,001
    ranks per group, which is small enough to broadcast and avoids shuffling the input rows.
    """
    ranks = score_percentiles(df, group_by, score_col).select(
        *group_by, score_col, col("percentile").alias(output_col)
    )
    return lookup_join(
        df, materialize(ranks), [*group_by, score_col], spread_by=df.columns
    )


def with_running_percentiles(
    df: DataFrame, group_by: Sequence[str], batch_col: str, score_col: str
) -> DataFrame:
    """Rank materialized rows that arrived in batches, so that later batches never change earlier ranks.

    Adds ``batch_percentile``, computed over the group's rows in the same batch, and ``cohort_percentile``,
    computed over its rows in that batch and all earlier ones.

    As in a Fenwick tree, the batches before index *n* decompose into one aligned block of 2^i batches for
    each bit *i* set in *n*. A score is ranked against these blocks rather than against every earlier batch,
    so the cost grows logarithmically with the number of batches.
    """
    scored = df.filter(col(score_col).isNotNull())
    counts = materialize(
        scored.groupBy(*group_by, batch_col, score_col).agg(
            count("*").alias("students")
        )
    )
    group_window = Window.partitionBy(*group_by)
    batches = counts.groupBy(*group_by, batch_col).agg(
        F.sum("students").alias("batch_size")
    )
    batches = batches.withColumns(
        {
            "number": F.row_number().over(group_window.orderBy(batch_col)) - 1,
            "cohort_size": F.sum("batch_size").over(group_window.orderBy(batch_col)),
            "bits": length(F.bin(count("*").over(group_window) - 1)),
        }
    )
    # Level 0 ranks a batch against itself. Level i + 1 ranks the upper half of a block against the lower half.
    levels = join_group_summary(counts, batches, [*group_by, batch_col]).withColumn(
        "level", expr("explode(sequence(0, bits))")
    )
    levels = levels.selectExpr(
        "*",
        "shiftright(number, level) AS block",
        "IF(level = 0, true, bit_get(number, level - 1) = 1) AS asks",
        "IF(level = 0, students, students * (1 - bit_get(number, level - 1))) AS rivals",
    )
    block_keys = [*group_by, "level", "block"]
    totals = with_running_totals(levels, block_keys, [score_col, "number"], ["rivals"])
    totals = totals.withColumn(
        "tied", F.sum("rivals").over(Window.partitionBy(*block_keys, score_col))
    )
    # Ties from earlier batches sort before the row being ranked, so its running total already includes them.
    lower_count = col("rivals_before") + col("rivals") - col("tied")
    rank_counts = (
        totals.filter("asks")
        .groupBy(
            *group_by, batch_col, score_col, "students", "batch_size", "cohort_size"
        )
        .agg(
            F.sum(when(col("level") == 0, lower_count)).alias("lower_in_batch"),
            F.sum(lower_count).alias("lower"),
            F.sum("tied").alias("tied"),
        )
    )
    batch_percentile = average_percentile(
        col("lower_in_batch"), col("students"), col("batch_size")
    )
    cohort_percentile = average_percentile(
        col("lower"), col("tied"), col("cohort_size")
    )
    join_keys = [*group_by, batch_col, score_col]
    ranks = rank_counts.select(
        *join_keys,
        batch_percentile.alias("batch_percentile"),
        cohort_percentile.alias("cohort_percentile"),
    )
    return lookup_join(df, materialize(ranks), join_keys, spread_by=df.columns)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based row number.

    Spark keeps only ``limit`` rows per group in each task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)
