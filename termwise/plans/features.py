"""Queries for the full feature tables and their individual components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwise.features import cohort, enrolment, placement, registration
from termwise.features.attributes import (
    DEMOGRAPHIC_FEATURES,
    COLLEGE_FLAGS,
    PROGRAMME_FLAGS,
    with_flags,
)
from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import (
    LABEL,
    REGISTRATION_TABLES,
    load_cohort_rows,
    build_feature_panel,
    with_history_features,
)
from termwise.seasons import FALL, SEASONS, SPRING, Season
from termwise.sources.scratch import materialize
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace


def features_spring(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = SPRING,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build the spring feature table with its spring-to-fall retention label, ordered by student and term."""
    return _ordered_panel(
        Sources(spark, data_dir), season, workspace or Workspace(spark)
    )


def features_fall(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = FALL,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build the fall feature table with its fall-to-spring retention label, ordered by student and term."""
    return _ordered_panel(
        Sources(spark, data_dir), season, workspace or Workspace(spark)
    )


def features_without_hindsight(
    spark: SparkSession, data_dir: str, *, season: Season = FALL
) -> DataFrame:
    """Build a point-in-time feature table as of the start of each term, to avoid data leakage in backtests.

    Records, tests and aid are included if loaded by the day before the term starts, and registrations if entered by
    then. The term's graduates are kept. Section start dates and programme markers have no load time and use current values.
    """
    return build_feature_panel(Sources(spark, data_dir), season.without_hindsight())


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credit students that each eligibility rule excludes from each term's cohort."""
    sources = Sources(spark, data_dir)
    records = cohort.aggregate_credit_records(
        sources["student_terms"], [term for season in SEASONS for term in season.terms]
    )
    return cohort.compute_cohort_funnel(records, sources["student_degrees"], SEASONS)


def cohort_members(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return the degree-seeking credit students in each modelled term, excluding that term's graduates."""
    members = load_cohort_rows(
        Sources(spark, data_dir), quarantine=workspace or Workspace(spark)
    )
    return members.select(*KEY_COLUMNS, "term_order", "home_college")


def encode_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cohort student's college, demographics and programme as indicator features."""
    encoded = with_flags(load_cohort_rows(Sources(spark, data_dir)))
    flags = [
        "new_student",
        *COLLEGE_FLAGS,
        *DEMOGRAPHIC_FEATURES,
        *PROGRAMME_FLAGS,
        "athletic_indicator",
    ]
    return encoded.select(*KEY_COLUMNS, "home_college", *flags)


def next_term_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each spring and fall enrolment with whether the student re-enrolled in the next main term."""
    sources = Sources(spark, data_dir)
    return with_history_features(
        enrolment.get_main_term_enrolments(sources["student_terms"]), sources, [LABEL]
    )


def prior_term_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPA as of the start of each enrolment, taken from the previous credit term."""
    sources = Sources(spark, data_dir)
    return with_history_features(
        enrolment.get_credit_terms(sources["student_terms"]), sources, ["gpa_at_start"]
    )


def first_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days from the start of class to each student's first registration for a term."""
    sources = Sources(spark, data_dir)
    sources.check(REGISTRATION_TABLES)
    registrations = registration.get_credit_registrations(sources["registrations"])
    return registration.get_first_registrations(
        registration.compute_registration_offsets(
            registrations, sources["class_sections"]
        )
    )


def number_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each student's qualifying placement tests in chronological order."""
    return placement.rank_test_attempts(Sources(spark, data_dir)["student_tests"])


def best_scores_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best score on each of the five placement tests, and the test count, as of each enrolment's term."""
    sources = Sources(spark, data_dir)
    features = ["ptest_exists", *placement.PLACEMENT_TESTS, "count_tests"]
    return with_history_features(
        enrolment.get_credit_terms(sources["student_terms"]), sources, features
    )


def best_placement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the five placement test scores to z-scores within each term, and add each enrolment's highest."""
    scores = materialize(
        best_scores_to_date(spark, data_dir).select(
            "student_id", "term_order", *placement.PLACEMENT_TESTS
        )
    )
    scaled = placement.standardize_by_group(scores, ["term_order"])
    return scaled.select(
        "student_id", "term_order", *placement.SCALED_COLUMNS, placement.BEST_SCORE
    )


def history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each enrolment for a test waiver to date, early college participation in any term and need-based aid."""
    sources = Sources(spark, data_dir)
    flags = ["test_waiver", "ever_early_college", "pell_eligible"]
    return with_history_features(
        enrolment.get_main_term_enrolments(sources["student_terms"]), sources, flags
    )


def gateway_bridge_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cohort students in the bridge and gateway programmes, who always get the highest support tier."""
    return _cohort_history(Sources(spark, data_dir), ["gateway_bridge"])


def features_as_of_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time versions, as of each term, of the three features that can leak future data."""
    features = ["gpa_at_start", "early_college_to_date", "gateway_bridge_in_term"]
    return _cohort_history(Sources(spark, data_dir), features)


def persistence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students in each entering cohort who remain continuously enrolled in each subsequent term."""
    return enrolment.compute_persistence_curve(
        Sources(spark, data_dir)["student_terms"]
    )


def _ordered_panel(sources: Sources, season: Season, workspace: Workspace) -> DataFrame:
    return build_feature_panel(sources, season, quarantine=workspace).orderBy(
        *KEY_COLUMNS
    )


def _cohort_history(sources: Sources, features: list[str]) -> DataFrame:
    members = with_flags(load_cohort_rows(sources)).select(
        *KEY_COLUMNS, "term_order", "home_college", "new_student"
    )
    return with_history_features(members, sources, features).select(
        *KEY_COLUMNS, *features
    )
