"""Data profiling queries for exploratory analysis before modelling."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termwise.features import registration
from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import LABEL, REGISTRATION_TABLES, build_feature_panel
from termwise.features.placement import BEST_SCORE, PLACEMENT_TESTS
from termwise.jobs.profile import COUNTED_COLUMNS, profile
from termwise.models.preparation import NON_INPUT_COLUMNS, ScaledPanel
from termwise.operators import correlation, profiling
from termwise.operators.sampling import SEED, sample_exact
from termwise.seasons import FALL, SPRING, Season
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace


def profile_job(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write all profiling reports for the training set and return the sizes of the training and current sets."""
    return profile(Sources(spark, data_dir), season, workspace or Workspace(spark))


def profile_job_fall(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Run ``profile_job`` for the fall season."""
    return profile_job(spark, data_dir, season=FALL, workspace=workspace)


def describe_numeric(
    spark: SparkSession, data_dir: str, *, season: Season = SPRING
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric training column."""
    return profiling.describe(_load_training_rows(spark, data_dir, season))


def describe_numeric_approx(
    spark: SparkSession, data_dir: str, *, season: Season = SPRING
) -> DataFrame:
    """Compute approximate quartiles of each numeric training column, for when exact quartiles are too expensive."""
    return profiling.describe_approx(_load_training_rows(spark, data_dir, season))


def means_by_outcome(
    spark: SparkSession, data_dir: str, *, season: Season = SPRING
) -> DataFrame:
    """Compute the mean of each feature, grouped by retention label."""
    return profiling.means_by(_load_training_rows(spark, data_dir, season), LABEL)


def null_profile(
    spark: SparkSession, data_dir: str, *, season: Season = SPRING
) -> DataFrame:
    """Compute the null count and null rate of each training column."""
    return profiling.null_profile(_load_training_rows(spark, data_dir, season))


def value_counts(
    spark: SparkSession, data_dir: str, *, season: Season = SPRING
) -> DataFrame:
    """Compute training set value counts for the label, placement test flag and college."""
    training_df = build_feature_panel(
        Sources(spark, data_dir), season, season.training_terms, COUNTED_COLUMNS
    )
    return profiling.value_counts(training_df, COUNTED_COLUMNS)


def placement_count_histogram(
    spark: SparkSession, data_dir: str, *, season: Season = SPRING
) -> DataFrame:
    """Build a histogram of placement test counts in the training set, with a bin width of 1."""
    training_df = build_feature_panel(
        Sources(spark, data_dir), season, season.training_terms, ["count_tests"]
    )
    return profiling.histogram(training_df, [], col("count_tests"), width=1)


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, season: Season = SPRING
) -> DataFrame:
    """Compute the correlation matrix of the numeric training columns using pairwise-complete rows."""
    training_df = _load_training_rows(spark, data_dir, season)
    return correlation.correlation_matrix(
        training_df, profiling.numeric_columns(training_df)
    )


def sample_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = FALL,
    size: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample training rows for plotting best placement score against GPA."""
    panel = ScaledPanel.build(
        Sources(spark, data_dir),
        season,
        [*KEY_COLUMNS, season.gpa_column, *PLACEMENT_TESTS],
    )
    return sample_exact(
        panel.training_rows().select(*KEY_COLUMNS, season.gpa_column, BEST_SCORE),
        KEY_COLUMNS,
        size,
        seed,
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, season: Season = SPRING
) -> DataFrame:
    """Measure each numeric feature's drift between the training terms and the current term."""
    panel_df = build_feature_panel(Sources(spark, data_dir), season)
    feature_columns = profiling.numeric_columns(panel_df, exclude=[LABEL])
    return profiling.compute_drift(
        panel_df, feature_columns, is_current=col("start_term") == season.current_term
    )


def feature_roles(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = LABEL,
    ignored: Collection[str] = NON_INPUT_COLUMNS,
    forced_numeric: Collection[str] = ("count_tests",),
) -> DataFrame:
    """Classify each spring training column as target, ignored, numeric or categorical."""
    return profiling.infer_column_roles(
        _load_training_rows(spark, data_dir, SPRING), target, ignored, forced_numeric
    )


def registration_timing_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate registrant counts and registration timing per term in a single pass over the registration log."""
    sources = Sources(spark, data_dir)
    sources.check(REGISTRATION_TABLES)
    credit_df = registration.get_credit_registrations(sources["registrations"])
    return registration.summarize_registration_timing(
        registration.compute_registration_offsets(credit_df, sources["class_sections"])
    )


def _load_training_rows(
    spark: SparkSession, data_dir: str, season: Season
) -> DataFrame:
    return ScaledPanel.build(Sources(spark, data_dir), season).training_rows()
