"""Tests for evaluating, rescoring and recalibrating historical scores."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from termwise import SPRING
from termwise.models.calibration import load_calibration_model
from termwise.plans import evaluation, evaluation_sql, inputs_sql
from tests.support import (
    append_rows,
    assert_comparable_to_baseline,
    assert_matches_sql,
    assert_same_rows,
    auc,
    make_enrolment,
    to_load_log_row,
    mark_query,
    query_duckdb,
    write_tables,
)


def fit_isotonic(scores, outcomes):
    """Fit an isotonic regression with the max-min formula and return the distinct scores and their fitted values."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.append(0, np.bincount(inverse, weights).cumsum())
        for weights in (None, outcomes)
    )
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return unique_scores, fitted


def test_snapshot_evaluation_picks_up_new_outcomes_without_rebuilding(
    spark, tmp_path, workspace
):
    data_dir = write_tables(
        tmp_path / "data",
        student_terms=[make_enrolment("1", "2022SP"), make_enrolment("2", "2023SP")],
    )

    def evaluate():
        report = evaluation.evaluate_snapshots_job(spark, data_dir, workspace=workspace)
        artifact_paths = [
            sorted(Path(workspace.folder.path, subdir).rglob("*"))
            for subdir in ("models", "snapshots")
        ]
        status = workspace.report("snapshots/2023SP/status").first().status
        return (
            status,
            report.where("dataset = 'production'").first().retained_count,
            artifact_paths,
        )

    status, retained_count, initial_paths = evaluate()
    assert (status, retained_count) == ("waiting", 0)
    append_rows(
        data_dir,
        "student_terms",
        [make_enrolment("2", "2023FA"), make_enrolment("late", "2023SP")],
    )
    assert evaluate() == ("posting", 1, initial_paths)


def test_status_is_waiting_until_first_next_term_enrolment_is_loaded(
    spark, tmp_path, workspace
):
    loads = [
        to_load_log_row(make_enrolment("1", term), datetime(2023, month, 2))
        for term, month in (("2023SP", 1), ("2023FA", 5))
    ]
    scores = [
        ("1", "2023SP", date(2023, 1, 13), "HW", 0.75),
        ("2", "2023SP", date(2023, 5, 2), "HW", 0.25),
    ]
    data_dir = write_tables(
        tmp_path / "data", student_term_loads=loads, score_snapshots=scores
    )
    as_of_dates = [date(2023, 5, 1), date(2023, 5, 2)]
    expected = [
        (as_of_dates[0], "2023SP", "waiting", 1, 0, None, None, None),
        (as_of_dates[1], "2023SP", "posting", 2, 1, 1, 1, 0.0625),
    ]
    assert_same_rows(
        evaluation.evaluate_as_outcomes_post(
            spark, data_dir, days=as_of_dates, workspace=workspace
        ),
        expected,
    )
    assert_same_rows(
        workspace.on(as_of_dates[0]).report("posted_outcomes"), expected[:1]
    )


@pytest.mark.parametrize(
    "tables",
    [
        pytest.param(name, marks=mark_query(evaluation.rescore_past_runs, on=name))
        for name in ("sample_dir", "messy_dir")
    ],
)
def test_past_runs_are_rescored_with_point_in_time_inputs(run, tables):
    assert_matches_sql(
        run.result.drop("new_score"), evaluation_sql.INPUTS_ON_RUN_DATES, run.data_dir
    )
    rebuilt = run.result.where("rebuilt = 1").toPandas()
    reported_auc = {
        row.scores: row.auc
        for row in run.workspace.report("past_runs/2023SP/metrics").collect()
    }
    for score_col in ("stored_score", "new_score"):
        assert reported_auc[score_col] == pytest.approx(
            auc(rebuilt.retained, rebuilt[score_col])
        )
    if tables == "sample_dir":
        prepared = query_duckdb(inputs_sql.PREPARED_SPRING_INPUTS, run.data_dir)
        current = prepared.query("start_term == '2023SP'").merge(
            rebuilt[["student_id", "new_score"]]
        )
        assert_comparable_to_baseline(
            prepared.query("start_term != '2023SP'"), current, SPRING, "new_score"
        )


@pytest.mark.parametrize(
    "tables",
    [
        pytest.param(name, marks=mark_query(evaluation.recalibrate_scores, on=name))
        for name in ("sample_dir", "messy_dir")
    ],
)
def test_scores_are_recalibrated_on_same_season_of_prior_years(run, tables):
    labelled = query_duckdb(evaluation_sql.SCORES_WITH_ACTUALS, run.data_dir)
    labelled = labelled[labelled.start_term.str.fullmatch("[0-9]{4}(SP|FA)")]
    expected = []
    for term, group in labelled.groupby("start_term"):
        history = labelled[
            labelled.start_term.str.endswith(term[4:]) & (labelled.start_term < term)
        ]
        calibrated_scores = [None] * len(group)
        if len(history):
            calibrated_scores = np.interp(
                group.score_1, *fit_isotonic(history.score_1, history.retained)
            ).tolist()
        students = zip(group.student_id, group.score_1, calibrated_scores, strict=True)
        expected += [
            (student_id, term, score, len(history), calibrated)
            for student_id, score, calibrated in students
        ]
    assert_same_rows(run.result, expected)

    current_df = run.result.where("start_term = '2023SP'")
    assert_same_rows(
        load_calibration_model(run.workspace, "2023SP").transform(
            current_df.drop("calibrated_score")
        ),
        current_df,
    )
    assert (
        run.workspace.report("recalibration/brier").count()
        == labelled.start_term.nunique()
    )
