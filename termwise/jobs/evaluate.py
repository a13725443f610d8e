"""Evaluate predictions against actual outcomes after the term ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from termwise.features.cohort import KEY_COLUMNS, get_credit_rows
from termwise.features.panel import LABEL, load_cohort_rows, with_history_features
from termwise.functions.codes import normalize_code
from termwise.functions.scores import predicted_label
from termwise.functions.terms import next_main_term
from termwise.jobs.train import model_and_current_features
from termwise.models.preparation import model_columns
from termwise.models.scoring import RetentionModel
from termwise.operators.metrics import BASELINE_RETENTION_RATE, Tally
from termwise.operators.tiering import tier_outcomes
from termwise.seasons import SEASONS, Season
from termwise.sources.history import PointInTimeSources
from termwise.sources.schemas import DOUBLE, INT, TEXT, build_schema
from termwise.sources.scratch import create_literal_table
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

OUTCOMES_SCHEMA = build_schema(
    student_id=TEXT,
    start_term=TEXT,
    home_college=TEXT,
    score_1=DOUBLE,
    label=INT,
    in_cohort=INT,
    retained=INT,
)
STORED_SCORE_COLUMNS = (*KEY_COLUMNS, "home_college", "score_1")
BRIER_COLUMNS = ("brier", "brier_reference", "brier_skill")
SUMMARY_COLUMNS = (
    "students",
    "unmatched",
    "tp",
    "fp",
    "fn",
    "tn",
    "accuracy",
    "precision",
    "recall",
    "auc",
)
OBSERVED_RANGE_BINS = 9
WAITING, POSTING = "waiting", "posting"


def load_actual_outcomes(
    sources: Sources,
    seasons: Sequence[Season] = SEASONS,
    attributes: Sequence[str] = (),
    terms: Sequence[str] | None = None,
) -> DataFrame:
    """Return each cohort row's current ``retained`` label, plus the ``attributes`` columns of its credit row.

    ``terms`` selects a subset of the seasons' terms, which avoids rebuilding the other cohorts.
    """
    cohort_df = load_cohort_rows(sources, seasons, terms).select(
        *KEY_COLUMNS, "term_order", *attributes
    )
    return with_history_features(cohort_df, sources, [LABEL], seasons, terms).drop(
        "term_order"
    )


def get_outcome_status(df: DataFrame, sources: Sources) -> DataFrame:
    """Return the ``status`` and the count of ``next_term_students`` with a credit row for each ``start_term``.

    While that count is zero, the term is ``waiting`` and all of its students appear as not retained.
    """
    terms_df = (
        df.select("start_term")
        .distinct()
        .withColumn("term", next_main_term(col("start_term")))
    )
    # Only well-formed spring and fall terms have a next term, so this collect is bounded.
    next_terms = [
        row.term for row in terms_df.select("term").dropna().distinct().collect()
    ]
    recent_df = sources["student_terms"].filter(
        col("term") >= min(next_terms, default="")[:4]
    )
    enrolments_df = get_credit_rows(
        recent_df.filter(normalize_code("term").isin(next_terms))
    )
    counts_df = enrolments_df.groupBy("term").agg(
        count_distinct("student_id").alias("posted")
    )
    enrolled_count = coalesce("posted", lit(0))
    status = when(enrolled_count > 0, POSTING).otherwise(WAITING).alias("status")
    return terms_df.join(counts_df, "term", "left").select(
        "start_term", status, enrolled_count.alias("next_term_students")
    )


def with_actuals(scores_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add the predicted ``label``, ``in_cohort`` and the actual ``retained`` to scores unique by student and term.

    A scored student who is no longer in the cohort, e.g. after graduating, counts as not retained.
    An existing ``retained`` column is renamed to ``retained_old``.
    """
    labelled_df = scores_df.withColumnRenamed(LABEL, f"{LABEL}_old").withColumn(
        "label", predicted_label(col("score_1"))
    )
    cohort_df = outcomes_df.select(*KEY_COLUMNS, lit(1).alias("in_cohort"), LABEL)
    return labelled_df.join(cohort_df, list(KEY_COLUMNS), "left").fillna(
        0, ["in_cohort", LABEL]
    )


def upsert_outcomes(
    scores_df: DataFrame, outcomes_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert into the workspace's ``outcomes`` table and return its contents.

    Existing rows keep their score and get the latest outcome. Only new or changed rows are written.
    """
    table = workspace.table("outcomes", OUTCOMES_SCHEMA, KEY_COLUMNS)
    if table.is_new():
        changes_df = with_actuals(scores_df.select(*STORED_SCORE_COLUMNS), outcomes_df)
    else:
        existing_df = table.read()
        new_scores_df = scores_df.join(existing_df, list(KEY_COLUMNS), "left_anti")
        all_scores_df = existing_df.select(*STORED_SCORE_COLUMNS).union(
            new_scores_df.select(*STORED_SCORE_COLUMNS)
        )
        changes_df = with_actuals(all_scores_df, outcomes_df).join(
            existing_df, [*KEY_COLUMNS, "in_cohort", LABEL], "left_anti"
        )
    table.upsert(changes_df)
    return table.read()


def evaluate_stored_scores(
    scores_df: DataFrame,
    sources: Sources,
    season: Season,
    workspace: Workspace,
    baseline_rate: float = BASELINE_RETENTION_RATE,
) -> DataFrame:
    """Evaluate the scores given to advisers, write the reports and return one summary row per term."""
    report_prefix = f"evaluation/{season.current_term}"
    reconciled_df = workspace.write_report(
        f"{report_prefix}/reconciled",
        with_actuals(scores_df, load_actual_outcomes(sources, [season])),
    )
    score_counts = Tally.of(reconciled_df, ["start_term"]).stored()
    unmatched_df = reconciled_df.groupBy("start_term").agg(
        count_if(col("in_cohort") == 0).alias("unmatched")
    )
    metrics_df = score_counts.metrics(usual_rate=baseline_rate).join(
        unmatched_df, "start_term"
    )
    # Round to 12 decimal places first so floating-point error does not affect half-even tie-breaking.
    rounded_brier_columns = [
        bround(F.round(name, 12), 3).alias(name) for name in BRIER_COLUMNS
    ]
    reports = {
        "summary": metrics_df.select(
            "start_term", *SUMMARY_COLUMNS, *rounded_brier_columns
        ),
        "confusion": score_counts.confusion_matrix(),
        "calibration": score_counts.calibration(),
        "status": get_outcome_status(score_counts.counts, sources),
    }
    if "tier" in scores_df.columns:
        reports["tiers"] = tier_outcomes(reconciled_df)
    return workspace.write_reports(report_prefix, reports)["summary"]


def compare_training_and_production(
    model: RetentionModel,
    features_df: DataFrame,
    season: Season,
    baseline_rate: float = BASELINE_RETENTION_RATE,
) -> DataFrame:
    """Return a model's metrics on the training terms (in-sample, so optimistic) and the completed current term."""
    dataset = when(col("start_term") == season.current_term, "production").otherwise(
        "train"
    )
    scored_df = model.with_probability(features_df, "score_1").withColumn(
        "dataset", dataset
    )
    metrics_df = Tally.of(scored_df, ["dataset"]).metrics(usual_rate=baseline_rate)
    datasets_df = create_literal_table(
        features_df.sparkSession, [("train",), ("production",)], "dataset string"
    )
    return (
        datasets_df.join(metrics_df, "dataset", "left")
        .fillna(0, "students")
        .select(
            "dataset",
            "students",
            "retained_rate",
            "accuracy",
            "precision",
            "recall",
            "auc",
            *BRIER_COLUMNS,
        )
    )


def evaluate_posted_outcomes(
    scores_df: DataFrame,
    sources: Sources,
    workspace: Workspace,
    as_of_sources: PointInTimeSources | None = None,
) -> DataFrame:
    """Evaluate each main term's earliest stored scores against enrolments as of the run date, and write the report.

    Terms still ``waiting`` have null metrics. Pass ``as_of_sources`` to reuse a point-in-time view for the run date.
    """
    as_of_sources = as_of_sources or PointInTimeSources.on(
        sources, workspace.run_date, with_degrees=True
    )
    eligible_df = scores_df.filter(
        (col("run_date") <= workspace.run_date)
        & next_main_term(col("start_term")).isNotNull()
    )
    metric_exprs = {
        "unmatched": count_if(col("in_cohort") == 0),
        "retained_count": count_if(col(LABEL) == 1),
        "brier": avg((col("score_1") - col(LABEL)) ** 2),
    }
    grouped_by_term = with_actuals(
        eligible_df, load_actual_outcomes(as_of_sources)
    ).groupBy("start_term")
    metrics_df = grouped_by_term.agg(
        count("*").alias("students"),
        *[expr.alias(name) for name, expr in metric_exprs.items()],
    )
    report_df = (
        get_outcome_status(eligible_df, as_of_sources)
        .join(metrics_df, "start_term")
        .select(
            lit(workspace.run_date).alias("as_of"),
            "start_term",
            "status",
            "students",
            "next_term_students",
            *[
                when(col("status") == POSTING, col(name)).alias(name)
                for name in metric_exprs
            ],
        )
    )
    return workspace.write_report("posted_outcomes", report_df)


def evaluate_saved_model(
    sources: Sources, season: Season, workspace: Workspace
) -> DataFrame:
    """Rescore the completed term with the saved model, write the reports and return the calibration table.

    The bins span the observed score range, and bin 0 holds the students with the minimum score.
    """
    report_prefix = f"rescored/{season.current_term}"
    model, features_df = model_and_current_features(
        sources, season, workspace, model_columns(season)
    )
    scored_df = workspace.write_report(
        f"{report_prefix}/scored",
        model.score(features_df, rescale=not season.scale_with_current_term),
    )
    score_counts = Tally.of(scored_df, ["start_term"]).stored()
    reports = {
        "metrics": score_counts.metrics(),
        "confusion": score_counts.confusion_matrix(),
        "calibration": score_counts.calibration(
            OBSERVED_RANGE_BINS, observed_range=True, lowest_edge=True
        ),
        "status": get_outcome_status(score_counts.counts, sources),
    }
    return workspace.write_reports(report_prefix, reports)["calibration"]
