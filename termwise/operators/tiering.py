"""Assign support tiers from scores, and build the reports that colleges use to choose their cutoffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    percentile_approx,
    rint,
    struct,
    try_divide,
    when,
)

from termwise.functions.codes import normalize_code
from termwise.functions.tiers import TIER_1, TierPolicy
from termwise.operators.ranking import (
    score_percentiles,
    with_percentile,
    with_running_percentiles,
)
from termwise.operators.skew import lookup_join
from termwise.sources.scratch import materialize

COLLEGE_TERM = ("start_term", "home_college")


def filter_valid_scores(snapshots: DataFrame) -> DataFrame:
    """Keep snapshot rows with a score in [0, 1], and normalize their term and college codes."""
    return snapshots.filter(col("score_1").between(0, 1)).withColumns(
        {name: normalize_code(name) for name in COLLEGE_TERM}
    )


def first_scores(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one valid score per student and term, keeping the earliest run.

    Ties within a run are broken by lowest score, then by college ascending with nulls last. ``keep``
    lists additional columns to return from the selected row.
    """
    sort_key = struct(
        "run_date",
        "score_1",
        isnull("home_college").alias("unplaced"),
        "home_college",
        *keep,
    )
    earliest = (
        filter_valid_scores(snapshots)
        .groupBy("student_id", "start_term")
        .agg(F.min(sort_key).alias("first"))
    )
    columns = [
        f"first.{name}" for name in ("run_date", "home_college", "score_1", *keep)
    ]
    return earliest.select("student_id", "start_term", *columns)


def with_college_percentile(scores: DataFrame) -> DataFrame:
    """Add ``hc_percentile``, the percentile rank of ``score_1`` within the student's college and term."""
    return with_percentile(
        materialize(scores), COLLEGE_TERM, "score_1", "hc_percentile"
    )


def policy_tier(policy: TierPolicy, percentile_col: str = "hc_percentile") -> Column:
    """Return the tier assigned by the policy's cutoffs, without overrides."""
    return policy.tier(col("home_college"), col(percentile_col), col("score_1"))


def with_tier(
    scores: DataFrame, policy: TierPolicy, override: str | None = None
) -> DataFrame:
    """Add ``hc_percentile`` and ``tier``.

    Students whose ``override`` flag is 1 get Tier 1. They are still ranked, so other percentiles are unaffected.
    """
    tier = policy_tier(policy)
    if override:
        tier = when(col(override) == 1, TIER_1).otherwise(tier)
    return with_college_percentile(scores).withColumn("tier", tier)


def late_registrant_tiers(scores: DataFrame, policy: TierPolicy) -> DataFrame:
    """Assign tiers to students scored after a term's first run, both within their run and in the cohort to date.

    A run with few late registrants is too small to rank alone: a single student is always in the top percentile.
    """
    scores = materialize(scores)
    ranked = with_running_percentiles(scores, COLLEGE_TERM, "run_date", "score_1")
    first_runs = materialize(
        scores.groupBy("start_term").agg(F.min("run_date").alias("opening"))
    )
    late_scores = (
        lookup_join(ranked, first_runs, ["start_term"], ["student_id"])
        .filter("run_date > opening")
        .drop("opening")
    )
    return late_scores.withColumns(
        {
            "batch_tier": policy_tier(policy, "batch_percentile"),
            "cohort_tier": policy_tier(policy, "cohort_percentile"),
        }
    )


def tier_outcomes(labeled_scores: DataFrame) -> DataFrame:
    """Aggregate retention outcomes by term, college and tier, including each tier's share of the college's leavers."""
    tier_stats = labeled_scores.groupBy(*COLLEGE_TERM, "tier").agg(
        count("*").alias("students"),
        count_if(col("retained") == 0).alias("leavers"),
        avg("retained").alias("retained_rate"),
        avg("score_1").alias("mean_score"),
    )
    college_leavers = F.sum("leavers").over(Window.partitionBy(*COLLEGE_TERM))
    return tier_stats.withColumn("leaver_share", try_divide("leavers", college_leavers))


def cutoff_sweep(scores: DataFrame) -> DataFrame:
    """Summarize the students strictly below each cutoff from 1% to 99%, per college and term.

    Each distinct score is counted once, in the bucket of the lowest cutoff above it. A cumulative
    sum over the cutoffs then gives the totals.
    """
    ranked = score_percentiles(
        scores.filter("home_college IS NOT NULL"), COLLEGE_TERM, "score_1"
    )
    bucketed = ranked.withColumns(
        {
            "percentile_entry": _first_cutoff_above("percentile"),
            "score_entry": _first_cutoff_above("score_1"),
        }
    ).selectExpr(
        *COLLEGE_TERM,
        "stack(2, percentile_entry, students, score_1, 0L, score_entry, 0L, NULL, students)"
        " AS (entry, by_percentile, score_1, by_score)",
    )
    bucket_stats = (
        bucketed.filter("entry < 100")
        .groupBy(*COLLEGE_TERM, "entry")
        .agg(
            F.sum("by_percentile").alias("by_percentile"),
            F.max("score_1").alias("highest_score"),
            expr("sum(by_percentile * (1 - score_1)) AS expected_leavers"),
            F.sum("by_score").alias("by_score"),
        )
    )
    all_cutoffs = (
        ranked.select(*COLLEGE_TERM)
        .distinct()
        .withColumn("entry", expr("explode(sequence(1, 99))"))
    )
    grid = all_cutoffs.join(bucket_stats, [*COLLEGE_TERM, "entry"], "left")
    cumulative_window = Window.partitionBy(*COLLEGE_TERM).orderBy("entry")
    return grid.fillna(0, ["by_percentile", "expected_leavers", "by_score"]).select(
        *COLLEGE_TERM,
        col("entry").alias("cutoff"),
        F.sum("by_percentile").over(cumulative_window).alias("by_percentile"),
        F.max("highest_score").over(cumulative_window).alias("highest_score"),
        F.sum("expected_leavers").over(cumulative_window).alias("expected_leavers"),
        F.sum("by_score").over(cumulative_window).alias("by_score"),
    )


def estimate_cutoff_scores(
    scores: DataFrame, policy: TierPolicy, accuracy: int = 10_000
) -> DataFrame:
    """Estimate tier boundary scores for each college in the policy, using approximate quantiles instead of ranking."""
    cutoffs = sorted(
        {value for rule in policy.rules for value in (rule.first, rule.second)}
    )
    college_scores = scores.filter(col("home_college").isin(policy.colleges))
    quantiles = college_scores.groupBy(*COLLEGE_TERM).agg(
        count("*").alias("students"),
        percentile_approx("score_1", cutoffs, accuracy).alias("quantiles"),
    )

    def get_boundary_score(cutoff_attr: str) -> Column:
        cases = []
        for rule in policy.rules:
            cutoff = getattr(rule, cutoff_attr)
            score = (
                lit(cutoff)
                if rule.basis == "score"
                else col("quantiles")[cutoffs.index(cutoff)]
            )
            cases.append(when(col("home_college") == rule.college, score))
        return coalesce(*cases)

    return quantiles.select(
        *COLLEGE_TERM,
        "students",
        get_boundary_score("first").alias("tier_1_score"),
        get_boundary_score("second").alias("tier_2_score"),
    )


def _first_cutoff_above(col_name: str) -> Column:
    """Return the lowest integer percentage strictly above the value, robust to floating-point error in ``value * 100``."""
    nearest = rint(col(col_name) * 100).cast("int")
    return when(col(col_name) < nearest / 100, nearest).otherwise(nearest + 1)
