"""Tests for ranking, running totals and sampling, checked against pandas and across repartitioning."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col

from termwise.functions.tiers import PERCENTILE_POLICY
from termwise.operators import ranking, sampling, tiering
from termwise.sources.scratch import create_literal_table
from tests.support import assert_same_rows


def test_percentile_averages_tied_ranks_and_propagates_nulls(spark):
    scores = [
        ("A", 0.1),
        ("A", 0.2),
        ("A", 0.2),
        ("A", 0.4),
        ("A", 0.9),
        ("A", None),
        (None, 0.5),
        ("", 0.0),
    ]
    ranked_df = ranking.with_percentile(
        create_literal_table(spark, scores, "g string, s double"), ["g"], "s", "p"
    )
    percentiles = [0.2, 0.5, 0.5, 0.8, 1.0, None, None, 1.0]
    assert_same_rows(
        ranked_df,
        [(*row, value) for row, value in zip(scores, percentiles, strict=True)],
    )


def test_tier_sizes_match_policy(spark):
    rows = [
        ("2023SP", college, score / 100)
        for college in [*PERCENTILE_POLICY.colleges, "ZZ"]
        for score in range(100)
    ]
    scores_df = create_literal_table(
        spark, rows, "start_term string, home_college string, score_1 double"
    )
    sizes = Counter(
        map(
            tuple,
            tiering.with_tier(scores_df, PERCENTILE_POLICY)
            .select("home_college", "tier")
            .collect(),
        )
    )
    expected = {
        "DA": [21, 33, 46],
        "HW": [15, 38, 47],
        "MX": [4, 24, 72],
        "TR": [13, 73, 14],
        "ZZ": [0, 0, 100],
    }
    assert {
        college: [sizes[college, f"Tier {tier}"] for tier in (1, 2, 3)]
        for college in expected
    } == expected


def test_running_percentiles_match_reranking_after_every_batch(spark):
    rng = random.Random(1)
    rows = [
        (num_batches, rng.randrange(num_batches), rng.randrange(30) / 29)
        for num_batches in [1, 2, 37] * 150
    ]
    pdf = pd.DataFrame(rows, columns=["g", "b", "s"])
    scores_df = create_literal_table(
        spark, pdf.itertuples(index=False), "g int, b int, s double"
    )
    pdf["in_batch"] = pdf.groupby(["g", "b"]).s.rank(pct=True)
    for batch in pdf.b.unique():
        pdf.loc[pdf.b == batch, "in_cohort"] = (
            pdf[pdf.b <= batch].groupby("g").s.rank(pct=True)
        )
    assert_same_rows(
        ranking.with_running_percentiles(scores_df, ["g"], "b", "s"),
        pdf.itertuples(index=False),
    )


def test_running_totals_over_range_partitions_include_null_groups_and_values(spark):
    rows = [
        (group, value, 2)
        for group in ("a", None)
        for value in (None, *[f"{n:03d}" for n in range(200)])
    ]
    totals_df = ranking.with_running_totals(
        create_literal_table(spark, rows, "g string, v string, n int"),
        ["g"],
        ["v"],
        ["n"],
    )
    assert_same_rows(
        totals_df, [(*row, 2 * (index % 201), 402) for index, row in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def students(spark):
    return spark.range(5_003).select(
        col("id").cast("string"), (col("id") % 7 < 2).cast("int").alias("label")
    )


def test_stratified_folds_are_balanced_and_independent_of_partitioning(students):
    folds_df = sampling.with_stratified_fold(students, ["id"], "label", folds=10)
    pdf = folds_df.toPandas()
    sizes = pdf.groupby(["label", "fold"]).size().unstack()
    assert list(sizes.columns) == list(range(10))
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    assert abs(pdf.id.astype(int).corr(pdf.fold)) < 0.05
    assert_same_rows(
        sampling.with_stratified_fold(
            students.repartition(3), ["id"], "label", folds=10
        ),
        folds_df,
    )


def test_holdout_split_respects_train_share_and_seed(students):
    def get_train_ids(df, **options):
        return {
            row.id
            for row in sampling.with_holdout_split(df, ["id"], **options)
            .where("side = 'train'")
            .collect()
        }

    assert len(get_train_ids(students)) == pytest.approx(0.7 * 5_003, abs=100)
    assert len(get_train_ids(students, train_share=0.2)) == pytest.approx(
        0.2 * 5_003, abs=100
    )
    assert (
        get_train_ids(students.repartition(3))
        == get_train_ids(students)
        != get_train_ids(students, seed=2)
    )


def test_sample_exact_returns_requested_size(students):
    sample_df = sampling.sample_exact(students, ["id"], 1_000)
    assert sample_df.distinct().count() == 1_000
    assert_same_rows(
        sampling.sample_exact(students.repartition(3), ["id"], 1_000), sample_df
    )
    assert sampling.sample_exact(students, ["id"], 9_999).count() == 5_003
