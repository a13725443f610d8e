"""Queries that evaluate predictions against actual next-term enrolments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import COHORT_TABLES, LABEL
from termwise.functions.tiers import PERCENTILE_POLICY, TierPolicy
from termwise.jobs import evaluate, rescore
from termwise.jobs.evaluate import (
    BRIER_COLUMNS,
    OBSERVED_RANGE_BINS,
    load_actual_outcomes,
    with_actuals,
)
from termwise.models.calibration import CALIBRATED_SCORE, recalibrate
from termwise.operators.metrics import BASELINE_RETENTION_RATE, Tally
from termwise.operators.tiering import first_scores, tier_outcomes
from termwise.plans.tiers import assign_tiers_with_override
from termwise.seasons import FALL, SPRING, Season
from termwise.session import map_concurrently
from termwise.sources.history import PointInTimeSources
from termwise.sources.scratch import materialize
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

SUBGROUP_DIMENSIONS = ("home_college", "gender", "ethnicity", "full_or_part_time")
CALIBRATION_COLUMNS = (
    "start_term",
    "bin",
    "lo",
    "hi",
    "students",
    "mean_score",
    "retained_rate",
)
# The spring scoring date, a midsummer date, and a date after fall enrolments are posted.
EVALUATION_DAYS = (date(2023, 2, 3), date(2023, 7, 1), date(2023, 10, 1))


def join_actuals(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Join the latest outcomes to the stored scores and upsert them into a table maintained across runs."""
    sources, scores = _load_stored_scores(spark, data_dir)
    return evaluate.upsert_outcomes(
        scores, load_actual_outcomes(sources), workspace or Workspace(spark)
    )


def evaluate_job_spring(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Evaluate the stored spring scores against actual outcomes, write the reports and return a per-term summary."""
    sources, scores = _load_stored_scores(spark, data_dir)
    spring_scores = scores.filter(col("start_term").endswith("SP"))
    return evaluate.evaluate_stored_scores(
        spring_scores, sources, SPRING, workspace or Workspace(spark)
    )


def evaluate_job_fall(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = FALL,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rescore the completed fall term with the saved model, write the reports and return the calibration table."""
    calibration = evaluate.evaluate_saved_model(
        Sources(spark, data_dir), season, workspace or Workspace(spark)
    )
    return calibration.drop("start_term", "retained_rate")


def evaluate_snapshots_job(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rescore the stored training and production snapshots, and compare their calibration and metrics.

    A missing model or snapshot is created first. Existing workspace artifacts are left unchanged.
    """
    sources = Sources(spark, data_dir)
    workspace = workspace or Workspace(spark)
    return rescore.compare_snapshots(
        rescore.ensure_workspace_artifacts(sources, season, workspace),
        sources,
        season,
        workspace,
    )


def evaluate_as_outcomes_post(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = EVALUATION_DAYS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Evaluate each scored term as of each date, or mark it as waiting if no next-term enrolments were posted yet."""
    sources, scores = _load_stored_scores(spark, data_dir)
    scores, workspace = materialize(scores), workspace or Workspace(spark)
    sources_by_date = PointInTimeSources.on_each(sources, days, with_degrees=True)

    def evaluate_as_of(as_of_date: date) -> DataFrame:
        return evaluate.evaluate_posted_outcomes(
            scores, sources, workspace.on(as_of_date), sources_by_date[as_of_date]
        )

    return reduce(
        DataFrame.union,
        map_concurrently(spark, evaluate_as_of, sorted(sources_by_date)),
    )


def rescore_past_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compare each stored score with the saved model's score, using the student's records as of the run date."""
    rescored = rescore.rescore_runs(
        Sources(spark, data_dir), season, workspace or Workspace(spark)
    )
    feature_cols = (
        season.gpa_column,
        "first_reg",
        "count_tests",
        "ft",
        "pell_eligible",
    )
    return rescored.select(
        "student_id",
        "run_date",
        "stored_score",
        LABEL,
        "rebuilt",
        *feature_cols,
        "new_score",
    )


def recalibrate_scores(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Recalibrate each stored score using the outcomes of similar scores in earlier years of the same season."""
    sources, scores = _load_stored_scores(spark, data_dir)
    labeled_scores = with_actuals(scores, load_actual_outcomes(sources)).select(
        *KEY_COLUMNS, "score_1", LABEL
    )
    return recalibrate(labeled_scores, workspace or Workspace(spark)).select(
        *KEY_COLUMNS, "score_1", "history_rows", CALIBRATED_SCORE
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1, kappa and MCC for each term's binary predictions."""
    metrics = _score_counts_by_term(spark, data_dir).metrics(auc=False)
    return metrics.select(
        "start_term",
        "students",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "kappa",
        "mcc",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term's students by actual and predicted outcome."""
    return _score_counts_by_term(spark, data_dir).confusion_matrix()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each term, with retained students as the positive class."""
    return (
        _score_counts_by_term(spark, data_dir)
        .metrics()
        .select("start_term", "positives", "negatives", "auc")
    )


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each term's ROC and precision-recall curves."""
    return _score_counts_by_term(spark, data_dir).threshold_curves()


def calibration_fixed(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compare each term's predicted and actual retention rates in equal-width score bins from 0 to 1."""
    return (
        _score_counts_by_term(spark, data_dir)
        .calibration(bins)
        .select(*CALIBRATION_COLUMNS)
    )


def calibration_range(
    spark: SparkSession, data_dir: str, *, bins: int = OBSERVED_RANGE_BINS
) -> DataFrame:
    """Compare each term's predicted and actual retention rates in equal-width bins over its observed score range."""
    return (
        _score_counts_by_term(spark, data_dir)
        .calibration(bins, observed_range=True)
        .select(*CALIBRATION_COLUMNS)
    )


def brier_skill(
    spark: SparkSession, data_dir: str, *, usual_rate: float = BASELINE_RETENTION_RATE
) -> DataFrame:
    """Compute each term's Brier skill score against a baseline that always predicts ``usual_rate``."""
    metrics = _score_counts_by_term(spark, data_dir).metrics(
        auc=False, usual_rate=usual_rate
    )
    return metrics.select("start_term", "students", *BRIER_COLUMNS)


def metrics_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics by college, gender, ethnicity and course load."""
    sources, scores = _load_stored_scores(spark, data_dir)
    labeled_scores = load_actual_outcomes(sources, attributes=SUBGROUP_DIMENSIONS).join(
        scores.select(*KEY_COLUMNS, "score_1"), list(KEY_COLUMNS)
    )
    by_subgroup = labeled_scores.unpivot(
        ["score_1", LABEL], list(SUBGROUP_DIMENSIONS), "dimension", "category"
    )
    metrics = Tally.of(by_subgroup, ["dimension", "category"]).metrics()
    return metrics.select(
        "dimension",
        "category",
        "students",
        "retained_rate",
        "mean_score",
        "brier",
        "auc",
    )


def outcomes_by_tier(
    spark: SparkSession, data_dir: str, *, policy: TierPolicy = PERCENTILE_POLICY
) -> DataFrame:
    """Aggregate outcomes by term, college and tier to show how well the tiers captured the students who left."""
    sources, scores = _load_stored_scores(spark, data_dir)
    return tier_outcomes(
        with_actuals(
            assign_tiers_with_override(scores, sources, policy),
            load_actual_outcomes(sources),
        )
    )


def _load_stored_scores(
    spark: SparkSession, data_dir: str
) -> tuple[Sources, DataFrame]:
    sources = Sources(spark, data_dir)
    sources.check(["score_snapshots", *COHORT_TABLES])
    return sources, first_scores(sources["score_snapshots"])


def _score_counts_by_term(spark: SparkSession, data_dir: str) -> Tally:
    sources, scores = _load_stored_scores(spark, data_dir)
    return Tally.of(with_actuals(scores, load_actual_outcomes(sources)), ["start_term"])
