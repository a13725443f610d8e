"""Tests for code, term and score functions, tier policies and season configuration."""

import pytest
from pyspark.sql.functions import col, lit

from termwise import SPRING
from termwise.functions import terms
from termwise.functions.codes import normalize_columns
from termwise.functions.scores import (
    basis_points,
    percent_text,
    predicted_label,
    right_closed_bin,
)
from termwise.functions.tiers import (
    MIXED_POLICY,
    PERCENTILE_POLICY,
    Cutoffs,
    TierPolicy,
)
from termwise.sources.scratch import create_literal_table


def evaluate_expression(spark, data_type, values, build_expr):
    df = create_literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(build_expr(col("x"))).collect()]


def test_normalize_columns_uppercases_and_trims_trailing_spaces_except_in_ids(spark):
    rows = [("0a ", "tr  ", float("nan")), ("1", " é\t", 1.0), ("2", "  ", None)]
    normalized_df = normalize_columns(
        create_literal_table(
            spark, rows, "student_id string, college string, gpa double"
        )
    )
    assert normalized_df.collect() == [
        ("0a ", "TR", None),
        ("1", " É\t", 1.0),
        ("2", "", None),
    ]


def test_term_filter_normalizes_codes_and_ignores_blank_terms(spark):
    values = ["2023sp ", "2023SP", " 2023SP", "2023FA", "", "prior"]
    actual = evaluate_expression(
        spark, "string", values, lambda _: terms.in_terms("x", ["2023Sp", "", "PRIOR"])
    )
    assert actual == [True, True, False, False, False, True]
    assert not any(
        evaluate_expression(
            spark, "string", values, lambda _: terms.in_terms("x", ["", " "])
        )
    )


def test_aid_year_and_next_term(spark):
    values = ["2023SP", "2022FA", "2022SU", "20XXSP", "+202SP", "2021 FA", "0099FA"]
    assert evaluate_expression(spark, "string", values, terms.aid_year) == [
        2023,
        2023,
        None,
        None,
        None,
        2022,
        100,
    ]
    next_terms = ["2023FA", "2023SP", None, None, None, None, "0100SP"]
    assert (
        evaluate_expression(spark, "string", values, terms.next_main_term) == next_terms
    )


def test_scores_use_decimal_rounding(spark):
    values = [0.57, 0.0, 1.0, 0.12345, 0.00005, 0.99995]
    assert evaluate_expression(spark, "double", values, percent_text) == [
        "57.00",
        "0.00",
        "100.00",
        "12.35",
        "0.01",
        "100.00",
    ]
    assert evaluate_expression(spark, "double", values, basis_points) == [
        5700,
        0,
        10000,
        1235,
        1,
        10000,
    ]


def test_score_at_threshold_predicts_not_retained(spark):
    assert evaluate_expression(spark, "double", [0.5, 0.5001], predicted_label) == [
        0,
        1,
    ]


def test_score_on_bin_edge_falls_in_lower_bin(spark):
    def assign_bins(low, high, num_bins, values):
        return evaluate_expression(
            spark,
            "double",
            values,
            lambda x: right_closed_bin(x, lit(low), lit(high), num_bins),
        )

    assert assign_bins(0.0, 1.0, 10, [0.0, 1e-300, 0.1, 0.3, 0.1 + 0.2, 0.7, 1.0]) == [
        0,
        1,
        1,
        3,
        4,
        7,
        10,
    ]
    assert assign_bins(0.1, 0.7, 9, [0.1, 0.3, 0.3001, 0.5, 0.7]) == [0, 3, 4, 6, 9]
    assert assign_bins(0.4, 0.4, 9, [0.4]) == [0]


def test_cutoffs_are_exclusive_and_unknown_colleges_default_to_last_tier(spark):
    rows = [("OH", 0.9, 0.41), ("OH", 0.0, 0.42), ("OH", 0.0, 0.71)]
    rows += [("DA", 0.22, 0.0), ("ZZ", 0.0, 0.0), (None, 0.0, 0.0)]
    students_df = create_literal_table(
        spark, rows, "college string, percentile double, score double"
    )
    tiers_df = students_df.select(
        MIXED_POLICY.tier(col("college"), col("percentile"), col("score"))
    )
    assert [tier[-1] for (tier,) in tiers_df.collect()] == list("123233")


def test_policies_load_from_json_and_reject_invalid_rules():
    policy = TierPolicy.from_json(
        '{"oh ": {"first": 0.42, "second": 0.71, "basis": "score"}}'
    )
    assert PERCENTILE_POLICY.with_rule(policy.rules[0]) == MIXED_POLICY
    with pytest.raises(ValueError, match="first <= second"):
        Cutoffs("DA", 0.6, 0.5)
    with pytest.raises(ValueError, match="basis"):
        Cutoffs("DA", 0.1, 0.5, basis="rank")
    with pytest.raises(ValueError, match="one per college"):
        TierPolicy((Cutoffs("DA", 0.1, 0.5), Cutoffs("da", 0.2, 0.5)))


def test_season_normalizes_terms_and_rejects_training_on_current_term():
    assert SPRING.with_terms(["2022sp ", "", "2022SP"], "2024sp").terms == (
        "2022SP",
        "2024SP",
    )
    with pytest.raises(ValueError, match="2022SP cannot be both"):
        SPRING.with_terms(current_term="2022sp")
