"""Model inputs: training snapshots, splits, folds, preprocessed features and SMOTE samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import LABEL, build_feature_panel
from termwise.features.placement import BEST_SCORE, PLACEMENT_TESTS
from termwise.jobs.snapshot import read_training_snapshot, write_training_snapshot
from termwise.models import oversampling
from termwise.models.preparation import (
    PREPARER_FILE,
    SCALER_FILE,
    FeaturePreprocessor,
    PlacementScaler,
    ScaledPanel,
    build_college_index,
    input_columns,
    model_columns,
    filter_by_terms,
    with_college_index,
)
from termwise.models.training import to_examples
from termwise.operators.sampling import SEED, with_stratified_fold, with_holdout_split
from termwise.seasons import FALL, SPRING, Season
from termwise.sources.scratch import materialize
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

# Default run date for the spring training snapshot, used when no workspace is provided.
SPRING_SNAPSHOT_DATE = date(2023, 2, 3)

NEIGHBOUR_KEY = (
    "neighbour.student_id AS neighbour_id",
    "neighbour.start_term AS neighbour_term",
)


def training_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write the scaled training set to a CSV snapshot for the workspace's run date and read it back."""
    workspace = workspace or Workspace(spark, run_date=SPRING_SNAPSHOT_DATE)
    write_training_snapshot(
        ScaledPanel.build(Sources(spark, data_dir), season), workspace
    )
    return read_training_snapshot(workspace, season)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    train_share: float = 0.7,
    seed: int = SEED,
) -> DataFrame:
    """Assign the training cohort to train and holdout sets using a reproducible random split."""
    cohort_df = build_feature_panel(
        Sources(spark, data_dir), season, season.training_terms, KEY_COLUMNS
    )
    return with_holdout_split(cohort_df, KEY_COLUMNS, train_share, seed)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    folds: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Assign the training cohort to cross-validation folds, stratified by label."""
    labelled_df = build_feature_panel(
        Sources(spark, data_dir), season, season.training_terms, [*KEY_COLUMNS, LABEL]
    )
    return with_stratified_fold(
        materialize(labelled_df), KEY_COLUMNS, LABEL, folds, seed
    )


def prepared_features_spring(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return the spring model's features for all terms, imputed and standardised with training statistics."""
    panel = ScaledPanel.build(Sources(spark, data_dir), SPRING, model_columns(SPRING))
    return _preprocess_features(panel, workspace or Workspace(spark)).drop(
        "home_college"
    )


def prepared_features_fall(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return the fall model's imputed features for all terms, with a college index fitted on the training set."""
    workspace = workspace or Workspace(spark)
    panel = ScaledPanel.build(Sources(spark, data_dir), FALL, model_columns(FALL))
    colleges = workspace.write_report(
        f"colleges/{FALL.current_term}", build_college_index(panel.training_rows())
    )
    features_df = _preprocess_features(panel, workspace, colleges)
    return with_college_index(features_df, colleges).select(
        *features_df.columns, "college_index"
    )


def frozen_placement_scaling(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compare each current student's best z-score under the saved training scaler and a current-term refit."""
    scores_df = materialize(
        build_feature_panel(
            Sources(spark, data_dir), season, columns=[*KEY_COLUMNS, *PLACEMENT_TESTS]
        )
    )
    current_df = filter_by_terms(scores_df, [season.current_term])
    scaler_path = (workspace or Workspace(spark)).dated(
        "preparation", season.current_term
    ) / "training_scaler.json"
    PlacementScaler.fitted_to(filter_by_terms(scores_df, season.training_terms)).save(
        scaler_path
    )

    frozen_df = (
        PlacementScaler.load(scaler_path)
        .transform(current_df)
        .withColumnRenamed(BEST_SCORE, "frozen_score")
    )
    comparison_df = PlacementScaler.fitted_to(current_df).transform(frozen_df)
    return comparison_df.select(
        "student_id", "frozen_score", col(BEST_SCORE).alias("refit_score")
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, *, season: Season = FALL
) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training example."""
    neighbours_df = oversampling.find_minority_neighbours(
        _training_examples(Sources(spark, data_dir), season)
    )
    return neighbours_df.selectExpr(
        "id.*", "neighbour_rank", *NEIGHBOUR_KEY, "distance"
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, *, season: Season = FALL, seed: int = SEED
) -> DataFrame:
    """Generate SMOTE samples that balance the training classes by interpolating between minority neighbours."""
    synthetic_df = oversampling.generate_smote_samples(
        _training_examples(Sources(spark, data_dir), season), seed=seed
    )
    feature_exprs = [
        f"vector[{index}] AS {name}" for index, name in enumerate(input_columns(season))
    ]
    return synthetic_df.selectExpr(
        "id.*",
        "CAST(copy_number AS INT) AS copy_number",
        *NEIGHBOUR_KEY,
        "weight",
        f"label AS {LABEL}",
        *feature_exprs,
    )


def _preprocess_features(
    panel: ScaledPanel, workspace: Workspace, colleges: DataFrame | None = None
) -> DataFrame:
    """Fit the preprocessor on the training set, save it with the scaler and apply it to all terms."""
    training_df = panel.training_rows()
    preprocessor = FeaturePreprocessor.fitted_to(training_df, panel.season, colleges)
    artifact_dir = workspace.dated("preparation", panel.season.current_term)
    panel.scaler.save(artifact_dir / SCALER_FILE)
    preprocessor.save(artifact_dir / PREPARER_FILE)
    feature_exprs = [
        expr(f"{sql} AS {name}") for name, sql in preprocessor.numeric_inputs().items()
    ]
    all_terms_df = training_df.union(panel.current_rows())
    return all_terms_df.select(
        *KEY_COLUMNS,
        LABEL,
        *feature_exprs,
        preprocessor.filled_college().alias("home_college"),
    )


def _training_examples(sources: Sources, season: Season) -> DataFrame:
    training_df = ScaledPanel.build(
        sources, season, model_columns(season)
    ).training_rows()
    return to_examples(training_df, FeaturePreprocessor.fitted_to(training_df, season))
