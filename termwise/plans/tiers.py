"""Ranking and tier assignment for scores stored by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from termwise.features.cohort import KEY_COLUMNS
from termwise.features.support import with_gateway_bridge
from termwise.functions.scores import basis_points
from termwise.functions.tiers import MIXED_POLICY, PERCENTILE_POLICY, TierPolicy
from termwise.operators import tiering
from termwise.operators.profiling import histogram
from termwise.operators.ranking import top_n_per_group
from termwise.operators.tiering import COLLEGE_TERM
from termwise.sources.tables import Sources

TIERING_TABLES = ("score_snapshots", "student_terms", "service_indicators")
RANKED_COLUMNS = (*KEY_COLUMNS, "home_college", "score_1", "hc_percentile")


def first_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest run's score for each student and term, which is the score used for tiering."""
    return tiering.first_scores(Sources(spark, data_dir)["score_snapshots"])


def percentile_in_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's percentile rank within its college and term, averaging ties."""
    return tiering.with_college_percentile(first_scores(spark, data_dir)).select(
        *RANKED_COLUMNS
    )


def tier_by_percentile(
    spark: SparkSession, data_dir: str, *, policy: TierPolicy = PERCENTILE_POLICY
) -> DataFrame:
    """Assign support tiers using each college's cutoffs, without overrides."""
    return tiering.with_tier(first_scores(spark, data_dir), policy).select(
        *RANKED_COLUMNS, "tier"
    )


def tier_with_override(
    spark: SparkSession, data_dir: str, *, policy: TierPolicy = PERCENTILE_POLICY
) -> DataFrame:
    """Assign tiers, overriding bridge and new gateway students to Tier 1 regardless of score."""
    sources = Sources(spark, data_dir)
    sources.check(TIERING_TABLES)
    return assign_tiers_with_override(
        tiering.first_scores(sources["score_snapshots"]), sources, policy
    )


def tier_mixed_basis(
    spark: SparkSession, data_dir: str, *, policy: TierPolicy = MIXED_POLICY
) -> DataFrame:
    """Assign tiers under the fall policy, where one college uses raw score cutoffs instead of percentiles."""
    return tier_with_override(spark, data_dir, policy=policy)


def tier_counts_by_college(
    spark: SparkSession, data_dir: str, *, policy: TierPolicy = PERCENTILE_POLICY
) -> DataFrame:
    """Count students per college, term and tier, and how many were promoted by the gateway/bridge override."""
    tiered_df = tier_with_override(spark, data_dir, policy=policy)
    return tiered_df.groupBy(*COLLEGE_TERM, "tier").agg(
        count("*").alias("students"),
        count_if(col("tier") != tiering.policy_tier(policy)).alias("moved_up"),
    )


def late_registrant_tiers(
    spark: SparkSession, data_dir: str, *, policy: TierPolicy = PERCENTILE_POLICY
) -> DataFrame:
    """Compare late registrants' tiers when ranked against all students scored to date and within their own batch."""
    late_registrants_df = tiering.late_registrant_tiers(
        first_scores(spark, data_dir), policy
    )
    return late_registrants_df.select(
        *KEY_COLUMNS,
        "run_date",
        "home_college",
        "batch_percentile",
        "cohort_percentile",
        "batch_tier",
        "cohort_tier",
    )


def highest_risk_students(
    spark: SparkSession, data_dir: str, *, per_college: int = 100
) -> DataFrame:
    """Return the students with the lowest retention scores per college and term, for outreach."""
    at_risk_df = top_n_per_group(
        first_scores(spark, data_dir),
        COLLEGE_TERM,
        ["score_1", "student_id"],
        per_college,
        "place",
    )
    return at_risk_df.select(*COLLEGE_TERM, "place", "student_id", "score_1")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a score histogram per college and term, with bins of width 0.1 starting at the group's minimum."""
    bins_df = histogram(
        first_scores(spark, data_dir),
        COLLEGE_TERM,
        basis_points(col("score_1")),
        width=1_000,
    )
    return bins_df.withColumns({edge: col(edge) / 10_000 for edge in ("lo", "hi")})


def tier_cutoff_sweep(
    spark: SparkSession, data_dir: str, *, policy: TierPolicy = PERCENTILE_POLICY
) -> DataFrame:
    """Count the students each college in the policy would serve at every cutoff from 1% to 99%."""
    return tiering.cutoff_sweep(
        first_scores(spark, data_dir).filter(col("home_college").isin(policy.colleges))
    )


def tier_cutoffs_approx(
    spark: SparkSession, data_dir: str, *, policy: TierPolicy = PERCENTILE_POLICY
) -> DataFrame:
    """Estimate each college's tier cutoff scores without ranking every student."""
    return tiering.estimate_cutoff_scores(first_scores(spark, data_dir), policy)


def assign_tiers_with_override(
    scores_df: DataFrame, sources: Sources, policy: TierPolicy
) -> DataFrame:
    """Rank the scores within ``scores_df`` and assign tiers, overriding gateway/bridge students to Tier 1."""
    flagged_df = with_gateway_bridge(
        scores_df, sources["student_terms"], sources["service_indicators"]
    )
    return tiering.with_tier(flagged_df, policy, override="gateway_bridge").select(
        *RANKED_COLUMNS, "gateway_bridge", "tier"
    )
