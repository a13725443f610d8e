"""Features from a student's enrolment history: the retention label, prior GPA and early college status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, last, lit, row_number

from termwise.features.cohort import get_credit_rows, is_credit_row
from termwise.functions.codes import normalize_code, flag
from termwise.functions.terms import (
    FALL_TO_SPRING,
    SPRING_TO_FALL,
    by_season,
    in_terms,
    is_main_term,
    main_term_number,
)
from termwise.operators.timeline import (
    all_terms_window,
    prior_terms_window,
    current_row_col,
    term_range_window,
    terms_to_date_window,
)

MOST_LISTED_ORDERS = 1_000


def get_credit_terms(student_terms: DataFrame) -> DataFrame:
    """Return the distinct ``student_id`` and ``term_order`` pairs that have a credit row."""
    return get_credit_rows(student_terms).select("student_id", "term_order").distinct()


def get_main_term_enrolments(student_terms: DataFrame) -> DataFrame:
    """Return the distinct ``student_id``, ``start_term`` and ``term_order`` of spring and fall credit rows."""
    main_term_df = get_credit_rows(student_terms).filter(is_main_term(col("term")))
    return main_term_df.select(
        "student_id", col("term").alias("start_term"), "term_order"
    ).distinct()


def is_early_college_row() -> Column:
    """Return whether a ``student_terms`` row is an early college enrolment (a student still in high school)."""
    return (normalize_code("early_college") == "YES") & (
        normalize_code("enrolled") == "YES"
    )


def enrolment_facts(student_terms: DataFrame) -> DataFrame:
    """Aggregate the ``credit`` enrolment, if any, and the early college status per student and term."""
    flagged_df = student_terms.select(
        "student_id",
        "term_order",
        expr("nanvl(gpa_cumulative, NULL) AS gpa"),
        is_credit_row().alias("credit"),
        is_early_college_row().alias("early_college"),
    )
    return (
        flagged_df.filter("credit OR early_college")
        .groupBy("student_id", "term_order")
        .agg(
            expr(
                "IF(bool_or(credit), struct(term_order, max(IF(credit, gpa, NULL)) AS gpa), NULL) AS credit"
            ),
            bool_or("early_college").alias("early_college"),
        )
    )


def affects_retention(student_terms: DataFrame, terms: Sequence[str]) -> Column:
    """Return a predicate for the rows that can affect :func:`retained` for the given terms.

    Term orders are read from the table because they may not match the term codes.
    If there are too many for an ``IN`` list, the predicate matches every row.
    """
    next_term_offset = by_season(
        normalize_code("term"), lit(SPRING_TO_FALL), lit(FALL_TO_SPRING)
    )
    calendar = (
        student_terms.filter(in_terms("term", terms))
        .select("term", "term_order")
        .distinct()
    )
    next_orders_df = calendar.select(
        col("term_order").cast("long") + next_term_offset
    ).distinct()
    next_orders = [
        order for (order,) in next_orders_df.limit(MOST_LISTED_ORDERS + 1).collect()
    ]
    if len(next_orders) > MOST_LISTED_ORDERS:
        return lit(True)
    return col("term_order").isNull() | col("term_order").isin(
        sorted(set(next_orders) - {None})
    )


def retained() -> Column:
    """Return 1 if the student enrols for credit in the next main term. Always 0 until that term has data."""

    def is_enrolled_at(offset: int) -> Column:
        return count("enrolment.credit").over(term_range_window(offset, offset)) > 0

    return flag(
        by_season(
            current_row_col("start_term"),
            is_enrolled_at(SPRING_TO_FALL),
            is_enrolled_at(FALL_TO_SPRING),
        )
    )


def gpa_at_start() -> Column:
    """Return the cumulative GPA from the previous credit term. A null GPA does not fall back to older terms."""
    return last("enrolment.credit", ignorenulls=True).over(prior_terms_window())["gpa"]


def ever_early_college() -> Column:
    """Return 1 if the student is in early college in any term, including later ones."""
    return flag(bool_or("enrolment.early_college").over(all_terms_window()))


def early_college_to_date() -> Column:
    """Return 1 if the student was in early college in or before this term."""
    return flag(bool_or("enrolment.early_college").over(terms_to_date_window()))


def compute_persistence_curve(student_terms: DataFrame) -> DataFrame:
    """Compute the count and share of each entering cohort still continuously enrolled ``step`` main terms later."""
    numbered_df = get_credit_terms(student_terms).withColumn(
        "number", main_term_number(col("term_order"))
    )
    student_window = Window.partitionBy("student_id").orderBy("term_order")
    steps = numbered_df.filter("number IS NOT NULL").select(
        F.min("term_order").over(student_window).alias("entry_order"),
        (row_number().over(student_window) - 1).alias("step"),
        (col("number") - F.min("number").over(student_window)).alias(
            "terms_since_entry"
        ),
    )
    # Terms attended equal terms elapsed only until the first enrolment gap.
    consecutive_df = steps.filter("step = terms_since_entry")
    counts = consecutive_df.groupBy("entry_order", "step").agg(
        count("*").alias("students")
    )
    return counts.withColumn(
        "share",
        col("students") / F.max("students").over(Window.partitionBy("entry_order")),
    )
