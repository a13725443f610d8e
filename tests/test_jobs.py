"""Scoring, publishing and evaluating: what they return, what they leave behind, and reruns after a stop."""

from dataclasses import replace
from functools import wraps

import pandas as pd
import pytest

from termwise import SPRING, Sources, Workspace
from termwise.functions.tiers import MIXED_POLICY
from termwise.jobs.cycle import TermCycle
from termwise.plans import evaluation
from tests.support import (
    Stopped,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    make_enrolment,
    stop,
    write_tables,
)


def assert_tiers_match_policy(frame, policy):
    """Check percentiles, tiers and percentages against pandas and the policy, student by student."""
    percentiles = frame.groupby("home_college").score_1.rank(pct=True)
    pd.testing.assert_series_equal(frame.hc_percentile, percentiles, check_names=False)
    rules = {rule.college: rule for rule in policy.rules}
    for row in frame.itertuples():
        tier = 3
        if rule := rules.get(row.home_college):
            value = row.score_1 if rule.basis == "score" else row.hc_percentile
            tier = 1 + (value >= rule.first) + (value >= rule.second)
        assert row.tier == f"Tier {1 if getattr(row, 'gateway_bridge', 0) else tier}"
        assert row.retention_score == f"{row.score_1 * 100:.2f}"


def inject_failure_at_stage(monkeypatch, stage):
    """Kill a cycle when it reaches this stage."""
    monkeypatch.setattr(
        TermCycle, stage, wraps(getattr(TermCycle, stage))(lambda cycle: stop())
    )


def test_newer_enrolments_update_outcomes_and_keep_scores(spark, tmp_path, workspace):
    day = workspace.run_date
    data_dir = write_tables(
        tmp_path / "data",
        student_terms=[make_enrolment("1", "2022FA"), make_enrolment("2", "2022FA")],
        score_snapshots=[
            ("1", "2022FA", day, "HW", 0.8),
            ("gone", "2022FA", day, None, 0.5),
        ],
    )
    before = evaluation.join_actuals(spark, data_dir, workspace=workspace)
    append_rows(
        data_dir,
        "student_terms",
        [make_enrolment("1", "2023SP"), make_enrolment("gone", "2023SP")],
    )
    append_rows(
        data_dir,
        "score_snapshots",
        [("1", "2022FA", day, "HW", 0.1), ("2", "2022FA", day, "HW", 0.3)],
    )
    after = evaluation.join_actuals(spark, data_dir, workspace=workspace)

    gone = ("gone", "2022FA", None, 0.5, 0, 0, 0)
    assert_same_rows(before, [("1", "2022FA", "HW", 0.8, 1, 1, 0), gone])
    assert_same_rows(
        after,
        [
            ("1", "2022FA", "HW", 0.8, 1, 1, 1),
            ("2", "2022FA", "HW", 0.3, 0, 1, 0),
            gone,
        ],
    )


def test_a_term_cycle_resumes_without_redoing_or_republishing(
    spark, messy_dir, workspace, monkeypatch
):
    sources = Sources(spark, messy_dir)
    unbroken = Workspace(spark, run_date=workspace.run_date)
    expected = TermCycle(sources, SPRING, unbroken).run()

    stages = [
        "build_features",
        "train_model",
        "score_students",
        "publish_tiers",
        "evaluate",
    ]
    calls = []

    def stopping_once_before_its_marker(stage):
        def run(cycle):
            stage(cycle)
            calls.append(stage.__name__)
            if calls.count(stage.__name__) == 1:
                raise Stopped

        run.__name__ = stage.__name__
        return run

    for name in stages:
        monkeypatch.setattr(
            TermCycle, name, stopping_once_before_its_marker(getattr(TermCycle, name))
        )
    for _ in stages:
        with pytest.raises(Stopped):
            TermCycle(sources, SPRING, workspace).run()
    assert_same_rows(TermCycle(sources, SPRING, workspace).run(), expected)
    assert calls == [name for name in stages for _ in range(2)]
    assert workspace.published.version == unbroken.published.version
    assert_same_rows(workspace.published.read(), unbroken.published.read())

    with pytest.raises(ValueError, match="other settings"):
        TermCycle(sources, replace(SPRING, policy=MIXED_POLICY), workspace).run()
