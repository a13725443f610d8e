"""Isotonic calibration of scores against observed outcomes from earlier years."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from termwise.features.panel import LABEL
from termwise.functions.terms import next_main_term
from termwise.session import map_concurrently
from termwise.sources.commits import CommitLog
from termwise.sources.scratch import materialize
from termwise.sources.workspace import Workspace

CALIBRATED_SCORE = "calibrated_score"


def recalibrate(labelled_scores_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``history_rows`` and ``calibrated_score`` to the spring and fall rows with a ``score_1`` and a label.

    A term's history is the same season in all earlier years. Its calibration model is an isotonic regression of
    the historical labels on their scores, so it never reorders students. The model is saved under the run date,
    and Brier scores before and after calibration are reported. A term without history gets a null calibrated score.
    """
    main_terms_df = materialize(
        labelled_scores_df.filter(next_main_term(col("start_term")).isNotNull())
    )
    grouped_by_score = main_terms_df.groupBy("start_term", "score_1")
    rates_df = materialize(
        grouped_by_score.agg(count("*").alias("students"), avg(LABEL).alias("rate"))
    )
    # Safe to collect: the calendar limits the number of valid terms.
    row_counts = dict(rates_df.groupBy("start_term").sum("students").collect())
    history_by_term = {
        term: [other for other in row_counts if other[4:] == term[4:] and other < term]
        for term in row_counts
    }

    def calibrate_term(term: str) -> DataFrame:
        regression = IsotonicRegression(
            featuresCol="score_1", labelCol="rate", weightCol="students"
        )
        model = regression.setPredictionCol(CALIBRATED_SCORE).fit(
            rates_df.filter(col("start_term").isin(history_by_term[term]))
        )
        commit_log = _get_commit_log(workspace, term)
        folder = commit_log.next_folder()
        model.save(folder.path)
        commit_log.seal(folder, {"history": history_by_term[term]})
        history_rows = lit(
            sum(row_counts[earlier_term] for earlier_term in history_by_term[term])
        ).cast("long")
        return model.transform(
            main_terms_df.filter(col("start_term") == term).withColumn(
                "history_rows", history_rows
            )
        )

    terms_with_history = [term for term in sorted(row_counts) if history_by_term[term]]
    uncalibrated_df = main_terms_df.filter(
        ~col("start_term").isin(terms_with_history)
    ).withColumns(
        {
            "history_rows": lit(0).cast("long"),
            CALIBRATED_SCORE: lit(None).cast("double"),
        }
    )
    calibrated_dfs = map_concurrently(
        workspace.spark, calibrate_term, terms_with_history
    )
    result_df = workspace.write_report(
        "recalibration/scores", reduce(DataFrame.union, calibrated_dfs, uncalibrated_df)
    )
    brier_before, brier_after = (
        avg((col(score_column) - col(LABEL)) ** 2)
        for score_column in ("score_1", CALIBRATED_SCORE)
    )
    brier_df = result_df.groupBy("start_term").agg(
        brier_before.alias("brier_before"), brier_after.alias("brier_after")
    )
    workspace.write_report("recalibration/brier", brier_df)
    return result_df


def load_calibration_model(
    workspace: Workspace, term: str
) -> IsotonicRegressionModel | None:
    """Load the term's calibration model for the run date, if any. Its ``transform`` adds ``calibrated_score``."""
    version = _get_commit_log(workspace, term).latest()
    return version and IsotonicRegressionModel.load(version.folder.path)


def _get_commit_log(workspace: Workspace, term: str) -> CommitLog:
    return CommitLog(workspace.dated("corrections", term))
