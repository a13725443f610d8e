"""Tests for data profiles against pandas, and for the error bounds of approximate profiles."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from termwise.functions.tiers import PERCENTILE_POLICY
from termwise.operators import profiling
from termwise.operators.correlation import correlation_matrix
from termwise.plans import (
    features_sql,
    inputs_sql,
    profiles,
    profiles_sql,
    tiers,
    tiers_sql,
)
from termwise.sources.scratch import create_literal_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    query_duckdb,
    write_tables,
)


def assert_approx_quantile(values, estimate, quantile, error):
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


def test_describe_interpolates_quartiles_and_returns_null_for_undefined_stats(spark):
    rows = [(1, 5.0, None), (2, None, None), (3, None, None), (10, None, None)]
    df = create_literal_table(spark, rows, "a int, b double, c int")
    assert_same_rows(
        profiling.describe(df),
        [
            ("a", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0),
            ("b", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("c", 0, *[None] * 7),
        ],
    )


def test_correlations_match_pandas_across_batches_and_with_large_offsets(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"x": rng.normal(size=300), "constant": 0.1, "empty": np.nan})
    pdf["offset"] = 1e6 + pdf.x + rng.normal(size=300)
    pdf["gappy"] = (pdf.x**3).where(pdf.index > 100)
    pdf["constant_where_gappy"] = pdf.gappy.notna() * 0.3
    df = create_literal_table(
        spark, pdf.itertuples(index=False), ", ".join(f"{name} double" for name in pdf)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "512"}):
        actual = (
            correlation_matrix(df, list(pdf))
            .toPandas()
            .set_index(["column_a", "column_b"])
        )
    pair_counts = pdf.notna().astype(int).T @ pdf.notna().astype(int)
    assert (
        actual.pair_count.unstack().loc[pdf.columns, pdf.columns] == pair_counts
    ).all(axis=None)
    np.testing.assert_allclose(
        actual.correlation.unstack().loc[pdf.columns, pdf.columns],
        pdf.corr(),
        atol=1e-9,
    )


def test_histogram_includes_empty_bins_and_last_bin_is_right_closed(spark):
    df = create_literal_table(
        spark, [("a", 2), ("a", 5), ("a", 6), ("a", None), (None, 7)], "g string, v int"
    )
    expected = [
        ("a", 1, 2, 3, 1),
        ("a", 2, 3, 4, 0),
        ("a", 3, 4, 5, 0),
        ("a", 4, 5, 6, 2),
        (None, 1, 7, 8, 1),
    ]
    assert_same_rows(profiling.histogram(df, ["g"], col("v"), width=1), expected)


def test_infer_column_roles_respects_overrides(spark):
    df = spark.range(30).selectExpr(
        "id",
        "id % 2 AS y",
        "id % 20 AS few",
        "id % 3 AS forced",
        "1D AS x",
        "'' AS key",
    )
    actual = profiling.infer_column_roles(
        df, target="y", ignored=["key"], forced_numeric=["forced"]
    )
    roles = [
        ("id", 30, "numeric"),
        ("y", 2, "target"),
        ("few", 20, "categorical"),
        ("forced", 3, "numeric"),
    ]
    assert_same_rows(actual, [*roles, ("x", None, "numeric"), ("key", 1, "ignored")])
    with pytest.raises(ValueError, match="typo"):
        profiling.infer_column_roles(df, "y", ["typo"], [])


def test_profiles_list_all_columns_for_empty_input(spark, tmp_path, workspace):
    data_dir = write_tables(tmp_path)
    sizes_df = profiles.profile_job(spark, data_dir, workspace=workspace)
    assert_same_rows(sizes_df, [("train", 0, 43, 0, 0, 0), ("current", 0, 43, 0, 0, 0)])
    expected = {
        "describe_numeric": 40,
        "null_profile": 43,
        "correlation_matrix": 1_600,
        "test_count_histogram": 0,
    }
    assert {
        name: workspace.report(f"profile/2023SP/{name}").count() for name in expected
    } == expected
    assert [row[1:] for row in profiles.feature_drift(spark, data_dir).collect()] == [
        (None,) * 5
    ] * 33
    assert profiles.feature_roles(spark, data_dir).count() == 43


def test_profile_job_reports_match_standalone_queries(spark, messy_dir, workspace):
    profiles.profile_job(spark, messy_dir, workspace=workspace)
    reference_queries = {
        "describe_numeric": profiles_sql.NUMERIC_SUMMARY,
        "means_by_outcome": profiles_sql.MEANS_BY_OUTCOME,
        "null_profile": profiles_sql.NULL_PROFILE,
        "value_counts": profiles_sql.VALUE_COUNTS,
        "test_count_histogram": profiles_sql.PLACEMENT_COUNT_HISTOGRAM,
        "correlation_matrix": profiles_sql.CORRELATION_MATRIX,
        "first_rows": f"{inputs_sql.TRAINING_SNAPSHOT} ORDER BY student_id, start_term LIMIT 5",
    }
    for name, sql in reference_queries.items():
        assert_matches_sql(workspace.report(f"profile/2023SP/{name}"), sql, messy_dir)


def test_approx_quartiles_are_within_error_bound(spark, sample_dir):
    train_pdf = query_duckdb(inputs_sql.TRAINING_SNAPSHOT, sample_dir)
    summaries = profiles.describe_numeric_approx(spark, sample_dir).collect()
    assert len(summaries) == 40
    for row in summaries:
        values = train_pdf[row.column_name].dropna().round(9)
        assert (row.value_count, row.minimum, row.maximum) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for name, quantile in profiling.QUARTILES.items():
            assert_approx_quantile(values, round(row[name], 9), quantile, error=0.001)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_approx_registration_timing_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    entries_by_term = dict(
        list(query_duckdb(features_sql.REGISTRATION_OFFSETS, data_dir).groupby("term"))
    )
    summaries = profiles.registration_timing_approx(spark, data_dir).collect()
    assert {row.term for row in summaries} == set(entries_by_term)
    for row in summaries:
        entries = entries_by_term[row.term]
        assert (row.entries, row.dated_entries) == (len(entries), entries.days.count())
        assert row.students == pytest.approx(
            entries.student_id.nunique(), rel=0.05, abs=2
        )
        for name, quantile in profiling.QUARTILES.items():
            assert_approx_quantile(
                entries.days.dropna(), row[name], quantile, error=0.01
            )


def test_approx_tier_cutoffs_are_within_error_bound(spark, sample_dir):
    groups = (
        query_duckdb(tiers_sql.FIRST_SCORES, sample_dir)
        .groupby(["start_term", "home_college"])
        .score_1
    )
    rules = {rule.college: rule for rule in PERCENTILE_POLICY.rules}
    estimates = tiers.tier_cutoffs_approx(spark, sample_dir).collect()
    assert {row[:2] for row in estimates} == {
        key for key in groups.groups if key[1] in rules
    }
    for row in estimates:
        scores = groups.get_group(row[:2])
        assert row.students == len(scores)
        assert_approx_quantile(
            scores, row.tier_1_score, rules[row.home_college].first, error=0.001
        )
        assert_approx_quantile(
            scores, row.tier_2_score, rules[row.home_college].second, error=0.001
        )


def test_plot_sample_is_drawn_uniformly_from_scaled_training_rows(spark, sample_dir):
    train_pdf = query_duckdb(inputs_sql.SCALED_FALL_FEATURES, sample_dir).query(
        "start_term != '2022FA'"
    )
    sample_pdf = profiles.sample_rows(spark, sample_dir).toPandas()
    matched_pdf = sample_pdf[["student_id", "start_term"]].merge(
        train_pdf, validate="one_to_one"
    )
    assert len(matched_pdf) == 1_000
    pd.testing.assert_frame_equal(
        sample_pdf,
        matched_pdf[sample_pdf.columns],
        check_dtype=False,
        rtol=0,
        atol=1e-9,
    )
    for column in ("start_term", "home_college"):
        train_freqs, sample_freqs = (
            pdf[column].value_counts(normalize=True) for pdf in (train_pdf, matched_pdf)
        )
        assert train_freqs.sub(sample_freqs, fill_value=0).abs().max() < 0.07
