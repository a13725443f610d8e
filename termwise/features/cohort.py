"""Cohort selection: each term's degree-seeking credit students, excluding that term's graduates."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from termwise.functions.codes import normalize_code, flag, is_any, normalize_columns
from termwise.functions.terms import in_terms
from termwise.operators.timeline import term_range_window
from termwise.seasons import Season

KEY_COLUMNS = ("student_id", "start_term")
NO_DEGREE = "NA"
CREDIT_AREA = "SEMESTER CREDIT"


def is_credit_row() -> Column:
    """Return whether a ``student_terms`` row is an enrolment for semester credit."""
    return (normalize_code("enrolled") == "YES") & (
        normalize_code("instructional_area") == CREDIT_AREA
    )


def get_credit_rows(student_terms: DataFrame) -> DataFrame:
    """Return the credit enrolments with normalized codes, including duplicates."""
    return normalize_columns(student_terms.filter(is_credit_row()))


def aggregate_credit_records(
    student_terms: DataFrame, terms: Iterable[str]
) -> DataFrame:
    """Aggregate to one row per student and term, with the minimum and maximum credit row as structs.

    The two are equal unless the rows conflict. Keeping only these allows partial aggregation
    before the shuffle, regardless of how many rows a student has.
    """
    credit_df = get_credit_rows(student_terms.filter(in_terms("term", terms)))
    version = struct(
        *[name for name in credit_df.columns if name not in ("student_id", "term")]
    )
    versions = credit_df.select(
        "student_id", col("term").alias("start_term"), version.alias("version")
    )
    return versions.groupBy(*KEY_COLUMNS).agg(
        F.min("version").alias("version"), F.max("version").alias("other_version")
    )


def find_conflicting_records(records: DataFrame) -> DataFrame:
    """Return the conflicting records from :func:`aggregate_credit_records`, each with two differing versions."""
    return records.filter("version != other_version")


def filter_eligible_rows(records: DataFrame, seasons: Sequence[Season]) -> DataFrame:
    """Filter :func:`aggregate_credit_records` output by the eligibility rules and expand the credit row's columns.

    Graduates are not removed here. Conflicting records are excluded because the correct version is unknown.
    """
    consistent_df = records.filter("version = other_version").select(
        *KEY_COLUMNS, "version.*"
    )
    return consistent_df.filter(
        reduce(operator.and_, _eligibility_rules(seasons).values())
    )


def build_cohort(
    records: DataFrame, student_degrees: DataFrame, seasons: Sequence[Season]
) -> DataFrame:
    """Return the rows from :func:`filter_eligible_rows`, excluding each term's graduates."""
    eligible_df = filter_eligible_rows(records, seasons)
    cohort_df = eligible_df.join(
        award_facts(student_degrees), ["student_id", "term_order"], "left_anti"
    )
    return cohort_df.select(*eligible_df.columns)


def award_facts(student_degrees: DataFrame) -> DataFrame:
    """Return the distinct student-terms with a degree award, flagged as ``graduated``."""
    return student_degrees.select(
        "student_id", "term_order", lit(True).alias("graduated")
    ).distinct()


def graduated() -> Column:
    """Return whether the student earns a degree in the current row's term."""
    return count("award.graduated").over(term_range_window(0, 0)) > 0


def compute_cohort_funnel(
    records: DataFrame, student_degrees: DataFrame, seasons: Sequence[Season]
) -> DataFrame:
    """Count each term's credit students by their first exclusion reason, or as ``in_cohort`` if none applies."""
    credit_df = records.selectExpr(
        *KEY_COLUMNS, "version.*", "version = other_version AS consistent"
    )
    status = when(~col("consistent"), "conflicting_rows")
    for reason, condition in _eligibility_rules(seasons).items():
        status = status.when(flag(condition) == 0, reason)
    status = status.when(col("graduated"), "graduated").otherwise("in_cohort")
    joined_df = credit_df.join(
        award_facts(student_degrees), ["student_id", "term_order"], "left"
    )
    return joined_df.groupBy("start_term", status.alias("status")).agg(
        count("*").alias("students")
    )


def count_conflicts(student_terms: DataFrame) -> DataFrame:
    """Return the row count and distinct version count for each student-term with conflicting credit rows."""
    credit_df = get_credit_rows(student_terms)
    versions = credit_df.groupBy(*credit_df.columns).count()
    counts = versions.groupBy("student_id", "term").agg(
        F.sum("count").alias("row_count"), count("*").alias("version_count")
    )
    return counts.filter("version_count > 1")


def conflicting_rows(student_terms: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return the raw credit rows for the student-terms reported by :func:`count_conflicts`."""
    conflict_keys = conflicts.selectExpr("student_id AS _student_id", "term AS _term")
    join_condition = (col("student_id") == col("_student_id")) & (
        normalize_code("term") == col("_term")
    )
    return student_terms.filter(is_credit_row()).join(
        conflict_keys, join_condition, "left_semi"
    )


def _eligibility_rules(seasons: Sequence[Season]) -> dict[str, Column]:
    """Return the conditions a credit row must satisfy, keyed by exclusion reason. A null result fails the rule."""
    plan_allowed = lit(True)
    for season in seasons:
        if season.excluded_plans:
            plan_allowed &= ~is_any("start_term", season.terms) | ~is_any(
                "academic_plan", season.excluded_plans
            )
    return {
        "early_college": col("early_college") == "NO",
        "no_degree_declared": col("declared_degree") != NO_DEGREE,
        "excluded_plan": plan_allowed,
    }
