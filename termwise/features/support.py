"""Features from financial aid and from the bridge and gateway support programmes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    when,
)

from termwise.features.attributes import IS_NEW_STUDENT
from termwise.features.cohort import KEY_COLUMNS
from termwise.functions.codes import flag, is_any, normalize_columns
from termwise.functions.terms import aid_year
from termwise.operators.timeline import all_terms_window, current_row_col
from termwise.seasons import Season

# The college that runs the programmes, and the service indicator reason codes that identify their students.
PROGRAMME_COLLEGE = "TR"
BRIDGE_REASONS = ("BRIDG",)
GATEWAY_REASONS = ("GW1", "GWY")


def aid_facts(financial_aid: DataFrame) -> DataFrame:
    """Return the distinct student and aid year pairs with a Pell grant candidacy."""
    pell_df = normalize_columns(financial_aid).filter(
        "federal_id = 'PELL' AND pell_candidacy = 'YES' AND aid_year IS NOT NULL"
    )
    return pell_df.select("student_id", "aid_year").distinct()


def pell_eligible() -> Column:
    """Return 1 if the student is a Pell candidate in this term's aid year."""
    return flag(
        array_contains(
            collect_list("aid.aid_year").over(all_terms_window()),
            aid_year(current_row_col("start_term")),
        )
    )


def programme_facts(service_indicators: DataFrame) -> DataFrame:
    """Return one row per student-term with a programme indicator, flagging whether any is for ``bridge``."""
    indicators = normalize_columns(service_indicators).filter(
        is_any("reason", BRIDGE_REASONS + GATEWAY_REASONS)
    )
    return indicators.groupBy("student_id", col("term").alias("start_term")).agg(
        bool_or(is_any("reason", BRIDGE_REASONS)).alias("bridge")
    )


def gateway_bridge_flag(term: Column) -> Column:
    """Return 1 for programme college students with a bridge indicator in ``term`` or, if new, a gateway indicator."""

    def has_indicator(term_col: Column) -> Column:
        return array_contains(collect_list(term_col).over(all_terms_window()), term)

    indicator_term = col("programme.start_term")
    in_bridge = has_indicator(when(col("programme.bridge"), indicator_term))
    return _priority_flag(
        current_row_col("home_college"),
        in_bridge,
        has_indicator(indicator_term),
        current_row_col("new_student") == 1,
    )


def current_term_of(seasons: Sequence[Season]) -> Column:
    """Return the current term of the season that contains the row's term."""
    return coalesce(
        *[
            when(current_row_col("start_term").isin(*season.terms), season.current_term)
            for season in seasons
        ]
    )


def with_gateway_bridge(
    scores: DataFrame, student_terms: DataFrame, service_indicators: DataFrame
) -> DataFrame:
    """Add ``gateway_bridge`` to stored scores, including those of students no longer in the cohort.

    Uses the indicators from each score's term. A student is new if any of their rows in that term qualifies.
    """
    normalized_df = normalize_columns(student_terms).withColumnRenamed(
        "term", "start_term"
    )
    new_students = (
        normalized_df.filter(IS_NEW_STUDENT)
        .select(*KEY_COLUMNS)
        .distinct()
        .withColumn("_new", lit(True))
    )
    indicators = programme_facts(service_indicators).withColumnRenamed(
        "bridge", "_bridge"
    )
    joined_df = scores.join(
        indicators.join(new_students, list(KEY_COLUMNS), "left"),
        list(KEY_COLUMNS),
        "left",
    )
    priority = _priority_flag(
        col("home_college"), col("_bridge"), col("_bridge").isNotNull(), col("_new")
    )
    return joined_df.select(*scores.columns, priority.alias("gateway_bridge"))


def _priority_flag(
    college: Column, in_bridge: Column, in_any_programme: Column, is_new: Column
) -> Column:
    return flag(
        (college == PROGRAMME_COLLEGE) & (in_bridge | (in_any_programme & is_new))
    )
