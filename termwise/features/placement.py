"""Features from placement tests and test waivers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, when

from termwise.functions.codes import code_of, flag, is_any, normalize_columns
from termwise.operators.moments import stable_mean, stable_stddev
from termwise.operators.ranking import with_row_number
from termwise.operators.skew import lookup_join
from termwise.operators.timeline import terms_to_date_window
from termwise.sources.scratch import materialize

# Maps each score column to its test name in the source data.
PLACEMENT_TESTS = {
    "aleks": "ALEKS PPL - Math",
    "sat_english": "SAT - New - Evidence Based Read & Writing",
    "sat_math": "SAT - New - Math Section Score SAT",
    "act_composite": "ACT - Composite",
    "cccrtw": "CCCRTW - Writing",
}
# These qualify with any score. Any SAT test qualifies at 100 or above; lower scores use an older scale.
ALWAYS_QUALIFYING = ("aleks", "act_composite", "cccrtw")
SAT_CATEGORY, LOWEST_SAT_SCORE = "SAT", 100
WAIVER_CATEGORY = "PLACEMENT TEST WAIVER"

SCALED_COLUMNS = tuple(f"{test}_scaled" for test in PLACEMENT_TESTS)
BEST_SCORE = "max_placement_score"


def flag_placement_tests(student_tests: DataFrame) -> DataFrame:
    """Normalize the test rows and add the ``qualifies`` (counts as a placement test) and ``waiver`` flags."""
    category = col("test_category")
    always_qualifies = is_any(
        "test", [PLACEMENT_TESTS[name] for name in ALWAYS_QUALIFYING]
    )
    is_qualifying_sat = (category == SAT_CATEGORY) & (
        col("high_score") >= LOWEST_SAT_SCORE
    )
    return normalize_columns(student_tests).withColumns(
        {
            "qualifies": always_qualifies | is_qualifying_sat,
            "waiver": category == WAIVER_CATEGORY,
        }
    )


def best_score_aggregates(condition: str = "qualifies") -> list[Column]:
    """Return a max-score aggregate per test over the :func:`flag_placement_tests` rows matching a SQL condition."""
    return [
        expr(
            f"max(IF(test = '{code_of(test)}' AND {condition}, high_score, NULL)) AS {name}"
        )
        for name, test in PLACEMENT_TESTS.items()
    ]


def rank_test_attempts(student_tests: DataFrame) -> DataFrame:
    """Number each student's qualifying test attempts chronologically from 1, including repeats."""
    order_cols = ["term_taken_order", "test", "high_score"]
    tests = (
        flag_placement_tests(student_tests)
        .filter("qualifies")
        .select("student_id", *order_cols)
    )
    ranked_df = with_row_number(tests, ["student_id"], order_cols, "test_number")
    return ranked_df.select(
        "student_id",
        col("test_number").cast("int"),
        "test",
        "high_score",
        "term_taken_order",
    )


def placement_facts(student_tests: DataFrame) -> DataFrame:
    """Aggregate best scores, attempts and waivers per student and term. Undated attempts affect only the count."""
    tests = flag_placement_tests(student_tests).filter("qualifies OR waiver")
    flagged_df = tests.withColumn("dated", col("term_taken_order").isNotNull())
    return flagged_df.groupBy(
        "student_id", col("term_taken_order").alias("term_order")
    ).agg(
        *best_score_aggregates("qualifies AND dated"),
        count_if("qualifies").alias("sittings"),
        expr("bool_or(qualifies AND dated) AS tested"),
        expr("bool_or(waiver AND dated) AS waived"),
    )


def best_score_to_date(test: str) -> Column:
    """Return the student's highest score on one of the :data:`PLACEMENT_TESTS` in or before this term."""
    return F.max(f"placement.{test}").over(terms_to_date_window())


def tested_to_date() -> Column:
    """Return 1 if the student took a placement test in or before this term."""
    return flag(bool_or("placement.tested").over(terms_to_date_window()))


def sittings_to_date() -> Column:
    """Count placement test attempts through this term. Undated attempts count only once there is a dated one."""
    return when(
        tested_to_date() == 1, F.sum("placement.sittings").over(terms_to_date_window())
    ).otherwise(0)


def waived_to_date() -> Column:
    """Return 1 if the student received a placement test waiver in or before this term."""
    return flag(bool_or("placement.waived").over(terms_to_date_window()))


def with_z_scores(
    df: DataFrame, means: Sequence[str], stddevs: Sequence[str]
) -> DataFrame:
    """Add each test's z-score and their maximum, given SQL expressions for each mean and standard deviation.

    A standard deviation of 0 is replaced with 1. A null score or mean produces a null z-score.
    """
    z_score_exprs = [
        f"({test} - {mean}) / IF({stddev} > 0, {stddev}, 1D) AS {name}"
        for test, name, mean, stddev in zip(
            PLACEMENT_TESTS, SCALED_COLUMNS, means, stddevs, strict=True
        )
    ]
    unscaled_df = df.drop(*SCALED_COLUMNS, BEST_SCORE)
    return unscaled_df.selectExpr("*", *z_score_exprs).selectExpr(
        "*", f"greatest({', '.join(SCALED_COLUMNS)}) AS {BEST_SCORE}"
    )


def standardize_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Standardize test scores within each non-null group of a materialized DataFrame and add each row's maximum."""
    mean_cols = [f"_{test}_mean" for test in PLACEMENT_TESTS]
    stddev_cols = [f"_{test}_spread" for test in PLACEMENT_TESTS]
    stats_df = df.groupBy(*group_cols).agg(
        *[
            stable_mean(test).alias(name)
            for test, name in zip(PLACEMENT_TESTS, mean_cols, strict=True)
        ],
        *[
            stable_stddev(test).alias(name)
            for test, name in zip(PLACEMENT_TESTS, stddev_cols, strict=True)
        ],
    )
    joined_df = lookup_join(df, materialize(stats_df), group_cols, spread_by=df.columns)
    return with_z_scores(joined_df, mean_cols, stddev_cols).drop(
        *mean_cols, *stddev_cols
    )
