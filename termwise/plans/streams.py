"""Streaming jobs. Each processes the available input files and returns its output table.

Rerunning a job with the same workspace resumes from its last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwise.plans.tiers import tier_by_percentile
from termwise.seasons import SEASONS, SPRING, Season
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace
from termwise.streaming import cohort, placement, registrations, scores
from termwise.streaming.runner import Pace

CATCH_UP = Pace()


def stream_first_registration(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Track each student's earliest registration offset per term as add/drop events arrive."""
    return registrations.track_first_registrations(
        Sources(spark, data_dir), workspace or Workspace(spark), pace
    )


def stream_unscored_registrants(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Maintain a deduplicated queue of current-term registrants with no published score."""
    sources = Sources(spark, data_dir)
    terms = [season.current_term for season in SEASONS]
    return registrations.queue_unscored_registrants(
        sources, terms, workspace or Workspace(spark), pace
    )


def stream_score_registrants(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    pace: Pace = CATCH_UP,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score current-term students with the saved model as their registrations arrive."""
    return registrations.score_registrants(
        Sources(spark, data_dir), season, workspace or Workspace(spark), pace
    )


def stream_best_test_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Track each student's best placement scores and first waiver as test results arrive."""
    return placement.track_best_scores(
        Sources(spark, data_dir), workspace or Workspace(spark), pace
    )


def stream_first_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Track each student's first and latest score per term as scoring runs arrive."""
    return scores.track_first_scores(
        Sources(spark, data_dir), workspace or Workspace(spark), pace
    )


def stream_outcome_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Track predicted and actual retention per college and tier as next-term enrolments arrive."""
    tiered_df = tier_by_percentile(spark, data_dir)
    return scores.monitor_outcomes(
        Sources(spark, data_dir), tiered_df, workspace or Workspace(spark), pace
    )


def stream_cohort_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Maintain each term's cohort roster as student records are inserted, updated and corrected."""
    return cohort.track_roster(
        Sources(spark, data_dir), SEASONS, workspace or Workspace(spark), pace
    )
