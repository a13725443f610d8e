"""Rescore historical data: stored snapshots with their associated model, and past runs with a new model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import LABEL, build_feature_panel
from termwise.functions.terms import in_terms
from termwise.jobs import snapshot
from termwise.jobs.evaluate import (
    BRIER_COLUMNS,
    STORED_SCORE_COLUMNS,
    load_actual_outcomes,
    evaluate_stored_scores,
    get_outcome_status,
    with_actuals,
)
from termwise.jobs.score import score_and_tier
from termwise.jobs.train import saved_or_starter_model, train_starter_from_snapshot
from termwise.models.preparation import ScaledPanel, model_columns
from termwise.models.scoring import RetentionModel, load_latest_model
from termwise.operators.metrics import BASELINE_RETENTION_RATE, Tally
from termwise.operators.tiering import first_scores
from termwise.seasons import Season
from termwise.sources.history import PointInTimeSources
from termwise.sources.scratch import materialize, create_literal_table
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

DATASETS = ("train", "production")
BINS = 10
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def evaluate_snapshots(
    sources: Sources,
    season: Season,
    workspace: Workspace,
    baseline_rate: float | None = None,
) -> DataFrame:
    """Evaluate the workspace's scored snapshots, and run :func:`compare_snapshots` if its inputs exist.

    ``baseline_rate`` is the reference forecast. It defaults to the training snapshot's retention rate if available.
    """
    model = load_latest_model(workspace, season)
    if model and snapshot.latest_training_date(workspace, season):
        comparison_df = compare_snapshots(model, sources, season, workspace)
        baseline_rate = (
            comparison_df.first().reference_rate
            if baseline_rate is None
            else baseline_rate
        )
    baseline_rate = BASELINE_RETENTION_RATE if baseline_rate is None else baseline_rate
    return evaluate_stored_scores(
        _load_first_scored_rows(workspace, season),
        sources,
        season,
        workspace,
        baseline_rate,
    )


def ensure_workspace_artifacts(
    sources: Sources, season: Season, workspace: Workspace
) -> RetentionModel:
    """Create the training snapshot, model and scored snapshot if missing, and return the model."""
    columns = snapshot.scoring_columns(season)
    features_df = None
    if snapshot.latest_training_date(workspace, season) is None:
        panel = ScaledPanel.build(sources, season, columns)
        snapshot.write_training_snapshot(panel, workspace)
        features_df = panel.current_features()
    model = load_latest_model(workspace, season) or train_starter_from_snapshot(
        workspace, season
    )
    archive = snapshot.scored_snapshots(workspace, season)
    if not archive.dates(until=workspace.run_date):
        features_df = (
            build_feature_panel(sources, season, [season.current_term], columns)
            if features_df is None
            else features_df
        )
        archive.write(
            score_and_tier(
                features_df, model, season, not season.scale_with_current_term
            ),
            workspace.run_date,
        )
    return model


def compare_snapshots(
    model: RetentionModel, sources: Sources, season: Season, workspace: Workspace
) -> DataFrame:
    """Rescore the training and production snapshots and write their metrics, confusion matrices and calibration.

    Uses the stored features, including z-scores. Only production outcomes are read from the current sources.
    Returns one row per ``dataset`` and score ``bin``, with bin-level counts and dataset-level metrics.
    """
    columns = snapshot.training_schema(season).names
    training_df = snapshot.read_training_snapshot(
        workspace, season, snapshot.latest_training_date(workspace, season)
    )
    production_df = with_actuals(
        _load_first_scored_rows(workspace, season),
        load_actual_outcomes(sources, [season]),
    )
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), *columns)
        for name, df in zip(DATASETS, (training_df, production_df), strict=True)
    ]
    # Materialize before and after scoring to limit constraint propagation: between a union and a filter,
    # the optimizer would derive a constraint for every subset of the inputs.
    scored_df = model.score_scaled(materialize(tagged_dfs[0].union(tagged_dfs[1])))
    score_counts = Tally.of(
        materialize(scored_df.select("dataset", LABEL, "score_1")), ["dataset"]
    ).stored()
    retention_rate = expr("sum(positives) / sum(positives + negatives)")
    baseline_rate = lit(
        score_counts.counts.filter(col("dataset") == DATASETS[0])
        .agg(retention_rate)
        .first()[0]
    ).cast("double")
    term_df = create_literal_table(
        workspace.spark, [(season.current_term,)], "start_term string"
    )
    reports = {
        "metrics": score_counts.metrics(usual_rate=baseline_rate).withColumn(
            "reference_rate", baseline_rate
        ),
        "confusion": score_counts.confusion_matrix(),
        "calibration": score_counts.calibration(BINS, lowest_edge=True, confusion=True),
        "status": get_outcome_status(term_df, sources),
    }
    reports = workspace.write_reports(f"snapshots/{season.current_term}", reports)

    grid_rows = [
        (name, bin_index) for name in DATASETS for bin_index in range(BINS + 1)
    ]
    bins_df = reports["calibration"].select(
        "dataset", "bin", *CONFUSION_COLUMNS, "mean_score", "retained_rate"
    )
    dataset_metrics_df = reports["metrics"].drop(
        *CONFUSION_COLUMNS, "mean_score", "retained_rate"
    )
    grid_df = create_literal_table(
        workspace.spark, grid_rows, "dataset string, bin int"
    )
    joined_df = grid_df.join(bins_df, ["dataset", "bin"], "left").join(
        dataset_metrics_df, "dataset", "left"
    )
    return joined_df.fillna(0, [*CONFUSION_COLUMNS, "students", "positives"]).select(
        *bins_df.columns,
        "students",
        col("positives").alias("retained_count"),
        baseline_rate.alias("reference_rate"),
        *("accuracy", "precision", "recall", "auc", *BRIER_COLUMNS),
    )


def rescore_runs(sources: Sources, season: Season, workspace: Workspace) -> DataFrame:
    """Compare the saved model's ``new_score`` with each ``stored_score`` of the current term, and write the reports.

    Each student's features are rebuilt as of their own ``run_date``. If the student was not in the
    cohort on that date, ``rebuilt`` is 0 and the features are null.
    """
    term = season.current_term
    report_prefix = f"past_runs/{season.current_term}"
    stored_df = materialize(
        first_scores(sources["score_snapshots"].filter(in_terms("start_term", [term])))
    )
    as_of_sources = PointInTimeSources.on_own_days(
        sources, stored_df.withColumnRenamed("run_date", "day")
    )
    feature_columns = [name for name in model_columns(season) if name != LABEL]
    # These sources are already cut off at the run date, so no further leakage filtering is needed.
    features_df = build_feature_panel(
        as_of_sources, replace(season, hindsight=True), [term], feature_columns
    )
    features_df = workspace.write_report(
        f"{report_prefix}/features",
        features_df.join(stored_df.select(*KEY_COLUMNS, "run_date"), list(KEY_COLUMNS)),
    )
    scored_df = saved_or_starter_model(sources, season, workspace).score(features_df)
    new_scores_df = scored_df.select(
        *features_df.drop("run_date", "home_college").columns,
        col("score_1").alias("new_score"),
    )

    old_scores_df = with_actuals(
        stored_df, load_actual_outcomes(sources, [season])
    ).withColumnRenamed("score_1", "stored_score")
    comparison_df = old_scores_df.join(
        new_scores_df, list(KEY_COLUMNS), "left"
    ).withColumn("rebuilt", col("new_score").isNotNull().cast("int"))
    comparison_df = workspace.write_report(f"{report_prefix}/scores", comparison_df)
    unpivoted_df = comparison_df.filter("rebuilt = 1").unpivot(
        LABEL, ["stored_score", "new_score"], "scores", "score_1"
    )
    metrics_df = (
        Tally.of(unpivoted_df, ["scores"])
        .metrics()
        .select("scores", "students", "auc", "brier")
    )
    workspace.write_reports(
        report_prefix,
        {"metrics": metrics_df, "status": get_outcome_status(stored_df, sources)},
    )
    return comparison_df


def _load_first_scored_rows(workspace: Workspace, season: Season) -> DataFrame:
    """Return each student's earliest score as of the run date, with its tier and input features."""
    archive = snapshot.scored_snapshots(workspace, season)
    scored_df = archive.read(
        snapshot.scored_schema(season), archive.dates(until=workspace.run_date)
    )
    feature_columns = [
        name
        for name in snapshot.training_schema(season).names
        if name not in STORED_SCORE_COLUMNS
    ]
    return first_scores(scored_df, keep=["tier", *feature_columns])
