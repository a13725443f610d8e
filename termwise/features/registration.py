"""Registration timing features from the add/drop log. Supports both batch and streaming input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from termwise.functions.codes import normalize_columns
from termwise.functions.terms import in_terms
from termwise.operators.profiling import approx_quartiles
from termwise.operators.skew import lookup_join
from termwise.operators.timeline import all_terms_window, current_row_col


def get_credit_registrations(
    registrations: DataFrame, terms: Iterable[str] | None = None
) -> DataFrame:
    """Return enrolments in credit classes, optionally limited to ``terms``. Those later dropped are still included."""
    term_filter = col("term").isNotNull() if terms is None else in_terms("term", terms)
    credit_df = normalize_columns(registrations.filter(term_filter)).filter(
        "status = 'E' AND academic_level = 'CRED'"
    )
    return credit_df.selectExpr(
        "colleague_id AS student_id", "term", "class_section", "status_date"
    )


def compute_registration_offsets(
    entries: DataFrame,
    class_sections: DataFrame,
    typical_entries: DataFrame | None = None,
) -> DataFrame:
    """Compute ``days`` since the section start for each :func:`get_credit_registrations` row; negative is early.

    A rescheduled section uses its latest start date. An open online section can account for a large
    share of the log, so the join handles skew. Streaming input needs ``typical_entries`` to detect hot keys.
    """
    start_dates = (
        normalize_columns(class_sections)
        .groupBy("class_section")
        .agg(F.max("start_date").alias("start_date"))
    )
    joined_df = lookup_join(
        entries,
        start_dates,
        ["class_section"],
        ["student_id", "status_date"],
        typical_entries,
    )
    return joined_df.selectExpr(
        "student_id", "term", "datediff(CAST(status_date AS DATE), start_date) AS days"
    )


def get_first_registrations(offsets: DataFrame) -> DataFrame:
    """Return the minimum offset per student and term as ``first_reg``, or null if all offsets are null."""
    return offsets.groupBy("student_id", "term").agg(F.min("days").alias("first_reg"))


def first_registration_in_term() -> Column:
    """Return ``first_reg`` for the row's term. Expects a timeline with few terms of :func:`get_first_registrations`."""
    term_facts = F.filter(
        collect_list("registration").over(all_terms_window()),
        lambda fact: fact["term"] == current_row_col("start_term"),
    )
    return get(term_facts, 0)["first_reg"]


def summarize_registration_timing(offsets: DataFrame) -> DataFrame:
    """Compute exact entry counts, approximate distinct students and approximate offset quartiles per term."""
    return offsets.groupBy("term").agg(
        count("*").alias("entries"),
        count("days").alias("dated_entries"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64("student_id"), 14)).alias(
            "students"
        ),
        *approx_quartiles("days", accuracy=1_000),
    )
