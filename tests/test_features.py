"""Tests for cohort selection and feature engineering on small handwritten datasets."""

from datetime import date, datetime

from termwise import FALL, SPRING, Sources
from termwise.features.panel import build_feature_panel
from termwise.features.placement import PLACEMENT_TESTS
from termwise.plans import features, records
from tests.support import (
    append_rows,
    assert_same_rows,
    make_enrolment,
    to_load_log_row,
    write_tables,
)


def test_cohort_filters_deduplicates_and_quarantines_conflicts(
    spark, tmp_path, workspace
):
    excluded_plan = SPRING.excluded_plans[0]
    rows = [
        make_enrolment("repeated", "2022SP", gpa_cumulative=float("nan")),
        make_enrolment("repeated", "2022sp ", gpa_cumulative=None, home_college="hw "),
        make_enrolment(
            "repeated",
            "2022SP",
            instructional_area="Adult Education",
            home_college="DA",
        ),
        make_enrolment("conflict", "2022SP"),
        make_enrolment("conflict", "2022SP", early_college="Yes"),
        make_enrolment("graduate", "2022SP"),
        make_enrolment("graduate", "2022FA", home_college=None),
        make_enrolment("plan", "2022SP", academic_plan=excluded_plan.lower()),
        make_enrolment("plan", "2023SP", academic_plan=None),
        make_enrolment("plan", "2022FA", academic_plan=excluded_plan),
        make_enrolment("undeclared", "2022SP", declared_degree=None),
        make_enrolment("undeclared", "2022FA", declared_degree="na"),
    ]
    data_dir = write_tables(
        tmp_path,
        student_terms=rows,
        student_degrees=[("graduate", 202203), ("repeated", None)],
    )
    assert_same_rows(
        features.cohort_members(spark, data_dir, workspace=workspace).drop(
            "term_order"
        ),
        [
            ("repeated", "2022SP", "HW"),
            ("graduate", "2022FA", None),
            ("plan", "2022FA", "HW"),
        ],
    )
    conflicts_df = workspace.quarantined("conflicts/spring_fall")
    assert conflicts_df.select(
        "student_id", "version.early_college", "other_version.early_college"
    ).collect() == [("conflict", "NO", "YES")]
    assert records.conflicting_student_terms(
        spark, data_dir, workspace=workspace
    ).collect() == [("conflict", "2022SP", 2, 2)]
    assert_same_rows(
        workspace.quarantined("conflicting_rows").select("early_college"),
        [("No",), ("Yes",)],
    )


def test_retained_label_requires_enrolment_in_next_main_term(spark, tmp_path):
    rows = [
        make_enrolment("1", term) for term in ("2021SP", "2022SP", "2022SU", "2022FA")
    ]
    labels_df = features.next_term_label(
        spark, write_tables(tmp_path, student_terms=rows)
    )
    assert_same_rows(
        labels_df.select("start_term", "retained"),
        [("2021SP", 0), ("2022SP", 1), ("2022FA", 0)],
    )


def test_prior_gpa_skips_unenrolled_terms_but_not_null_gpas(spark, tmp_path):
    rows = [
        make_enrolment("1", "2021SP", gpa_cumulative=3.0),
        make_enrolment("1", "2021SP", gpa_cumulative=float("nan")),
        make_enrolment("1", "2021FA", gpa_cumulative=2.0, enrolled="No"),
        make_enrolment("1", "2022SP", gpa_cumulative=None),
        make_enrolment("1", "2022FA", gpa_cumulative=3.5),
    ]
    gpa_df = features.prior_term_gpa(spark, write_tables(tmp_path, student_terms=rows))
    assert_same_rows(
        gpa_df, [("1", 202103, None), ("1", 202203, 3.0), ("1", 202302, None)]
    )


def test_feature_panel_values_for_single_student(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        student_terms=[
            make_enrolment(
                "1",
                "2023SP",
                home_college="tr",
                retention_status="New",
                athletic_indicator=None,
            )
        ],
        student_tests=[
            ("1", PLACEMENT_TESTS["aleks"], "Placement", 40.0, 202203),
            ("1", PLACEMENT_TESTS["aleks"], None, 55.0, 202303),
            ("1", PLACEMENT_TESTS["aleks"], "Placement", 99.0, None),
            ("1", PLACEMENT_TESTS["aleks"], "Placement", 80.0, 202402),
            ("1", "SAT - Total", "SAT", 900.0, 202203),
            ("1", PLACEMENT_TESTS["sat_math"], "SAT", 99.0, 202203),
            ("1", "Waiver", "Placement Test Waiver", None, 202401),
        ],
        registrations=[
            ("1", "2023SP", "moved", "E", datetime(2023, 1, 7, 23, 59), "CRED"),
            ("1", "2023SP", "moved", "D", datetime(2022, 1, 1), "CRED"),
            ("1", "2023SP", "unlisted", "E", datetime(2022, 1, 1), "CRED"),
        ],
        class_sections=[("moved", date(2023, 1, 10)), ("MOVED ", date(2023, 1, 17))],
        financial_aid=[("1", "Pell", 2023, "yes")],
        service_indicators=[("1", "2023sp", "gwy")],
    )
    expected = {
        "aleks": 55.0,
        "sat_math": None,
        "count_tests": 4,
        "test_waiver": 0,
        "first_reg": -10,
        "pell_eligible": 1,
        "gateway_bridge": 1,
        "hc_tr": 1,
        "athletic_indicator": 1,
        "age": 0,
        "eth_other": 0,
    }
    (row,) = build_feature_panel(
        Sources(spark, data_dir), SPRING, columns=list(expected)
    ).collect()
    assert row.asDict() == expected


def test_future_terms_affect_features_only_when_hindsight_is_enabled(spark, tmp_path):
    rows = [
        make_enrolment("1", "2021SP", home_college="TR"),
        make_enrolment("1", "2022FA", early_college="Yes"),
    ]
    loads = [to_load_log_row(row, datetime(2020, 12, 1)) for row in rows]
    indicators = [("1", "2023SP", "BRIDG")]
    data_dir = write_tables(
        tmp_path,
        student_terms=rows,
        student_term_loads=loads,
        service_indicators=indicators,
    )
    sources = Sources(spark, data_dir)
    columns = ["ever_early_college", "gateway_bridge"]
    assert build_feature_panel(sources, SPRING, columns=columns).collect() == [(1, 1)]
    assert build_feature_panel(
        sources, SPRING.without_hindsight(), columns=columns
    ).collect() == [(0, 0)]


def test_point_in_time_features_ignore_data_after_term_cutoff(spark, tmp_path):
    on_cutoff_day = datetime(2022, 8, 19, 12)
    after_cutoff = datetime(2022, 8, 20)
    data_dir = write_tables(
        tmp_path,
        student_terms=[make_enrolment("1", "2023SP")],
        student_term_loads=[
            to_load_log_row(make_enrolment("1", "2022FA"), on_cutoff_day)
        ],
        student_test_loads=[
            ("1", PLACEMENT_TESTS["aleks"], "Placement", 40.0, 202302, on_cutoff_day)
        ],
        class_sections=[("section", date(2022, 8, 22))],
    )
    (before,) = features.features_without_hindsight(spark, data_dir).collect()
    assert (before.aleks, before.first_reg, before.retained) == (40.0, None, 1)

    same_term_results = [
        (PLACEMENT_TESTS["aleks"], "Placement", 90.0),
        ("Waiver", "Placement Test Waiver", None),
    ]
    append_rows(
        data_dir,
        "student_test_loads",
        [("1", *result, 202302, after_cutoff) for result in same_term_results],
    )
    append_rows(
        data_dir,
        "registrations",
        [("1", "2022FA", "section", "E", datetime(2022, 10, 3), "CRED")],
    )
    append_rows(data_dir, "student_degrees", [("1", 202302)])
    append_rows(
        data_dir, "financial_aid_loads", [("1", "PELL", 2023, "Yes", after_cutoff)]
    )
    updates = [
        make_enrolment("1", "2022FA", enrolled="No"),
        make_enrolment("2", "2022FA"),
    ]
    append_rows(
        data_dir,
        "student_term_loads",
        [to_load_log_row(row, after_cutoff) for row in updates],
    )
    assert features.features_without_hindsight(spark, data_dir).collect() == [before]


def test_terms_are_configurable_and_output_is_sorted(spark, tiny_dir):
    rows = features.features_fall(
        spark, tiny_dir, season=FALL.with_terms(["2017fa", ""], "2021FA")
    ).collect()
    keys = [(row.student_id, row.start_term) for row in rows]
    assert keys == sorted(keys)
    assert {term for _, term in keys} == {"2017FA", "2021FA"}
