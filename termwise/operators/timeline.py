"""Point-in-time lookups of a student's history as of a given term.

Range joins would fan out each enrolment by the student's earlier records and need one shuffle
per source. Instead, each source is pre-aggregated to a few facts per student and term. The facts
are unioned with the input rows and sorted once, and every feature is a window function over that
timeline. A student's timeline is bounded by the number of terms, regardless of their record count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col

from termwise.functions.codes import quoted

ROW = "row"


def term_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-student range window from offset ``start`` to ``end``, relative to the row's term order."""
    return (
        Window.partitionBy("_student").orderBy("_term_order").rangeBetween(start, end)
    )


def prior_terms_window() -> WindowSpec:
    """Return a window over the student's facts before the row's term, plus undated facts."""
    return term_range_window(Window.unboundedPreceding, -1)


def terms_to_date_window() -> WindowSpec:
    """Return a window over the student's facts up to and including the row's term, plus undated facts."""
    return term_range_window(Window.unboundedPreceding, Window.currentRow)


def all_terms_window() -> WindowSpec:
    """Return a window over all of the student's facts."""
    return term_range_window(Window.unboundedPreceding, Window.unboundedFollowing)


def current_row_col(name: str) -> Column:
    """Return a column of the input row for which a feature is being computed."""
    return col(f"{ROW}.{name}")


def along_timeline(
    rows: DataFrame, facts: Mapping[str, DataFrame], features: Mapping[str, Column]
) -> DataFrame:
    """Add features to rows that have a ``student_id`` and a ``term_order``. No rows are added or dropped.

    Args:
        rows: The enrolments to compute features for.
        facts: Per-student aggregates by name. Those without a ``term_order`` are undated.
        features: Expressions over this module's windows that refer to facts as ``name.column``.
    """
    timeline = _pack_entries(ROW, rows, rows.columns)
    for name, fact_df in facts.items():
        value_cols = [
            column
            for column in fact_df.columns
            if column not in ("student_id", "term_order")
        ]
        timeline = timeline.unionByName(
            _pack_entries(name, fact_df, value_cols), allowMissingColumns=True
        )
    enriched = timeline.select(
        ROW, *[feature.alias(name) for name, feature in features.items()]
    )
    return enriched.filter(col(ROW).isNotNull()).select(f"{ROW}.*", *features)


def _pack_entries(
    struct_name: str, rows: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Pack the value columns into one struct, so the union doesn't null-pad every column of the other sources."""
    term_order = "term_order" if "term_order" in rows.columns else "NULL"
    return rows.selectExpr(
        "student_id AS _student",
        f"CAST({term_order} AS BIGINT) AS _term_order",
        f"struct({', '.join(map(quoted, value_cols))}) AS {quoted(struct_name)}",
    )
