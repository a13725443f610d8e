"""Tests for query plans at cluster scale: scan pruning, broadcast joins and data skew."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, row_number, spark_partition_id

from termwise import FALL, SPRING, Sources
from termwise.features import panel
from termwise.features.panel import _load_credit_records, build_feature_panel
from termwise.jobs.evaluate import get_outcome_status
from termwise.operators import ranking, skew
from termwise.plans import features, tiers
from termwise.sources import history
from termwise.sources.scratch import materialize, create_literal_table
from tests.support import make_enrolment, get_executed_plan, settings, write_tables

# Simulate large inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 90,000 rows: a third with one hot key, a third with a null key and a third spread over 1,000 keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return materialize(spark.range(90_000).selectExpr("id", key_expr))


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_tables_equal(actual_df, expected_df):
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and actual_df.count() == expected_df.count()
    )


def test_lookup_join_broadcasts_small_table_and_salts_hot_keys_otherwise(spark, skewed):
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    assert "BroadcastHashJoin" in get_executed_plan(
        skew.lookup_join(skewed, lookup_df, ["key"], ["id"])
    )
    with settings(spark, LARGE_SCALE_CONFIG):
        unsalted_df = skewed.join(lookup_df, "key", "left")
        salted_df = skew.lookup_join(skewed, lookup_df, ["key"], ["id"])
        assert "Broadcast" not in get_executed_plan(salted_df)
        assert (
            max_partition_fraction(salted_df)
            < 0.25
            < 0.33
            < max_partition_fraction(unsalted_df)
        )
        assert_tables_equal(salted_df, unsalted_df)


def test_group_summary_join_supports_aqe_skew_optimization(spark, skewed):
    skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, LARGE_SCALE_CONFIG | skew_config):
        assert "skew=true" in get_executed_plan(
            skew.join_group_summary(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_row_number_distributes_skewed_duplicates_across_partitions(spark, skewed):
    df = skewed.selectExpr("key", "IF(id % 2 = 0, NULL, id % 5000) AS value")
    with settings(spark, LARGE_SCALE_CONFIG):
        numbered_df = ranking.with_row_number(df, ["key"], ["value"], "number")
        assert max_partition_fraction(numbered_df) < 0.3
    window_row_number = row_number().over(Window.partitionBy("key").orderBy("value"))
    assert_tables_equal(numbered_df, df.withColumn("number", window_row_number))


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = skew.repeat_rows(
        create_literal_table(spark, [("a", 400_001), ("b", 0)], "row string, n int"),
        "n",
        "copy",
    )
    assert (
        repeated_df.agg(count("*"), count_distinct("copy"), F.max("copy")).first()
        == (400_001,) * 3
    )
    assert max_partition_fraction(repeated_df) < 0.3


def test_load_log_is_sorted_only_within_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(history, "LOADS_PER_TASK", 1_000)
    loads_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "string(id % 10000) AS student_id",
        "IF(id < 20000, '2020fa ', '2020FA') AS term",
        "IF(id % 2 = 0, 'credit', NULL) AS instructional_area",
        "id DIV 20000 AS loaded_at",
    )
    latest_df = history._latest_versions(loads_df)
    assert "Sort" not in get_executed_plan(latest_df).partition("Exchange")[2]
    assert max_partition_fraction(latest_df) < 0.05
    assert latest_df.agg(count("*"), F.min("loaded_at")).first() == (20_000, 1)


def test_point_in_time_views_share_one_sort_of_load_log(spark, messy_dir, monkeypatch):
    sources = Sources(spark, messy_dir)
    as_of_dates = [date(1990, 1, 1), date(2021, 1, 10), date(2023, 7, 1)]
    materialized_dfs = []
    monkeypatch.setattr(
        history,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    terms_by_date = {
        as_of: view["student_terms"]
        for as_of, view in history.PointInTimeSources.on_each(
            sources, as_of_dates
        ).items()
    }
    assert (
        len(materialized_dfs) == 1
        and terms_by_date[as_of_dates[0]].isEmpty()
        and not terms_by_date[as_of_dates[-1]].isEmpty()
    )
    for as_of in as_of_dates:
        assert_tables_equal(
            terms_by_date[as_of],
            history.PointInTimeSources.on(sources, as_of)["student_terms"],
        )


def test_historical_cohort_is_sorted_only_within_bounded_partitions(
    spark, messy_dir, monkeypatch
):
    as_of_sources = history.PointInTimeSources.on(
        Sources(spark, messy_dir), date(2023, 7, 1)
    )
    monkeypatch.setattr(
        history, "LOADS_PER_TASK", as_of_sources["student_terms"].count() // 40
    )
    records_df = _load_credit_records(as_of_sources, [SPRING], SPRING.terms, None)
    assert "Sort" not in get_executed_plan(records_df).partition("Exchange")[2]
    assert records_df.rdd.getNumPartitions() >= 40


def test_feature_plan_stays_in_jvm_and_pushes_down_term_filters(spark, tiny_dir):
    with settings(
        spark, LARGE_SCALE_CONFIG | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan = get_executed_plan(build_feature_panel(Sources(spark, tiny_dir), SPRING))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert plan.count("Window [") == 1 and plan.count("Join [") == 1
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 8
    assert sum("StringStartsWith(term,2023)" in scan for scan in scans) == 3
    assert any("In(aid_year, [2020," in scan for scan in scans)


def test_feature_panel_reads_only_tables_for_requested_columns(spark, tiny_dir):
    files = build_feature_panel(
        Sources(spark, tiny_dir), SPRING, columns=["count_tests"]
    ).inputFiles()
    tables = {re.search(r"(\w+)\.parquet", file)[1] for file in files}
    assert tables == {"student_terms", "student_degrees", "student_tests"}


def test_highest_risk_students_applies_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_executed_plan(tiers.highest_risk_students(spark, tiny_dir)),
    )


def test_scaling_within_terms_does_not_shuffle_enrolments(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        scaled_df = features.best_placement_score(spark, sample_dir)
        assert (
            "Exchange hashpartitioning"
            not in scaled_df._jdf.queryExecution().executedPlan().toString()
        )


def test_lookup_join_uses_sort_merge_only_when_table_is_too_large_to_hash(
    spark, skewed, monkeypatch
):
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, LARGE_SCALE_CONFIG):
        assert "Sort" not in get_executed_plan(
            skew.lookup_join(skewed, lookup_df, ["key"], ["id"])
        )
        monkeypatch.setattr(skew, "HASHED_BYTES_PER_TASK", 1)
        assert "SortMergeJoin" in get_executed_plan(
            skew.lookup_join(skewed, lookup_df, ["key"], ["id"])
        )


def test_fall_timeline_includes_only_enrolments_that_affect_features(
    spark, tmp_path, monkeypatch
):
    rows = [
        *[
            make_enrolment("1", term)
            for term in ("2017FA", "2021SP", "2021FA", "2022SP", "2022SU")
        ],
        make_enrolment("2", "2017FA", early_college="yes "),
        make_enrolment("2", "2021FA"),
        # Synthetic edge case: term_order values that are inconsistent with their term codes.
        make_enrolment("3", "2021FA") | {"term_order": 7},
        make_enrolment("3", "2016SU") | {"term_order": 8},
    ]
    sources = Sources(spark, write_tables(tmp_path, student_terms=rows))
    row_counts = []
    original_along_timeline = panel.along_timeline

    def spy_along_timeline(members, facts, requested):
        row_counts.append(facts["enrolment"].count())
        return original_along_timeline(members, facts, requested)

    def collect_features():
        return sorted(
            build_feature_panel(
                sources, FALL, columns=["student_id", "retained", "ever_early_college"]
            ).collect()
        )

    monkeypatch.setattr(panel, "along_timeline", spy_along_timeline)
    expected = [("1", 1, 0), ("2", 0, 1), ("3", 1, 0)]
    assert collect_features() == expected and row_counts == [3]
    monkeypatch.setattr(panel.enrolment, "MOST_LISTED_ORDERS", 1)
    assert collect_features() == expected and row_counts == [3, len(rows)]


def test_outcome_status_counts_only_following_terms(spark, tmp_path):
    rows = [
        make_enrolment("1", "2021FA"),
        make_enrolment("1", "2023SP"),
        *[make_enrolment("2", "2023SP") | {"term": "2023sp "}] * 2,
    ]
    sources = Sources(spark, write_tables(tmp_path, student_terms=rows))
    terms_df = create_literal_table(
        spark, [("2022FA",), ("2023SP",), ("2022SU",)], "start_term string"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        status_df = get_outcome_status(terms_df, sources)
        assert "GreaterThanOrEqual(term,2023)" in get_executed_plan(status_df)
    assert sorted(status_df.collect()) == [
        ("2022FA", "posting", 2),
        ("2022SU", "waiting", 0),
        ("2023SP", "waiting", 0),
    ]
    assert get_outcome_status(
        terms_df.where("start_term = '2022SU'"), sources
    ).collect() == [("2022SU", "waiting", 0)]
