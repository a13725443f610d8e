"""Tests for evaluation metrics against values that can be verified by hand."""

import pytest

from termwise.operators.metrics import Tally
from termwise.sources.scratch import create_literal_table
from tests.support import assert_same_rows

OUTCOMES = [0, 0, 1, 0, 1, 1, 0, 1]
SCORES = [0.0, 0.1, 0.3, 0.3, 0.6, 0.7, 0.7, 1.0]


def make_tally(spark, outcomes, scores):
    rows = [(None, *pair) for pair in zip(outcomes, scores, strict=True)]
    return Tally.of(
        create_literal_table(spark, rows, "term string, retained int, score_1 double"),
        ["term"],
    )


def test_metrics_match_expected_values(spark):
    actual = make_tally(spark, OUTCOMES, SCORES).metrics().first().asDict()
    expected = {
        "tp": 3,
        "fp": 1,
        "fn": 1,
        "tn": 3,
        "f1": 0.75,
        "kappa": 0.5,
        "mcc": 0.5,
        "auc": 0.8125,
    }
    expected |= {
        "brier": 0.16625,
        "brier_reference": 0.2621,
        "brier_skill": 1 - 0.16625 / 0.2621,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_brier_reference_base_rate_is_configurable(spark):
    assert (
        make_tally(spark, OUTCOMES, SCORES)
        .metrics(auc=False, usual_rate=0.5)
        .first()
        .brier_reference
        == 0.25
    )


def test_undefined_metrics_are_null_for_single_class(spark):
    score_counts = make_tally(spark, [0, 0], [0.2, 0.5])
    actual = score_counts.metrics().first()
    assert [
        actual[name] for name in ("precision", "recall", "f1", "kappa", "mcc", "auc")
    ] == [None] * 6
    assert_same_rows(
        score_counts.confusion_matrix(), [(None, 0, 2, 0), (None, 1, 0, 0)]
    )


def test_large_counts_do_not_overflow(spark):
    large_count = 10**15
    counts = [
        ("t", 0.9, 3 * large_count, large_count),
        ("t", 0.1, large_count, 3 * large_count),
    ]
    df = create_literal_table(
        spark, counts, "term string, score double, positives bigint, negatives bigint"
    )
    actual = Tally(df, ("term",)).metrics().first()
    assert (actual.kappa, actual.mcc, actual.auc) == pytest.approx((0.5, 0.5, 0.75))


def test_calibration_bins_exclude_lowest_edge_by_default(spark):
    def get_bin_counts(bins_df):
        return [row.students for row in bins_df.orderBy("bin").collect()]

    score_counts = make_tally(spark, OUTCOMES, SCORES)
    assert get_bin_counts(score_counts.calibration()) == [1, 0, 2, 0, 0, 1, 2, 0, 0, 1]
    assert get_bin_counts(
        score_counts.calibration(9, observed_range=True, lowest_edge=True)
    ) == [1, 1, 0, 2, 0, 0, 1, 2, 0, 1]
    assert (
        get_bin_counts(
            make_tally(spark, [0, 1], [0.4, 0.4]).calibration(9, observed_range=True)
        )
        == [0] * 9
    )
