"""Generate small source tables with a high rate of the data quality issues seen in real extracts.

All students, remarks and malformed codes are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from termwise.features.placement import PLACEMENT_TESTS
from termwise.sources.schemas import LOAD_LOGS
from tests.support import make_enrolment, get_term_order, write_tables

NAN = float("nan")
TERMS = [
    f"{year}{season}" for year in range(2018, 2024) for season in ("SP", "SU", "FA")
]
MALFORMED_TERMS = [
    "",
    "20XXSP",
    "FA19",
    "2021 FA",
    "+202SP",
    " 2023SP",
    "2023SP\t",
    "2022FA\n",
    "٢٠٢٣SP",
    "a/b=c",
]
MESSY_TEXT = 'Tr - moved, "urgent" \\ see\r\nform 課程 ' * 4
LOAD_DATES = [
    datetime(2018, 1, 1),
    datetime(2021, 8, 19),
    datetime(2023, 1, 2),
    datetime(2023, 7, 1),
]
COLLEGES = (
    ["TR"] * 8
    + ["OH"] * 4
    + [
        "DA",
        "HW",
        "KK",
        "MX",
        "WR",
        "ZZ",
        " TR",
        "Académie",
        "",
        None,
        None,
        MESSY_TEXT,
    ]
)


def write_messy_tables(data_dir: Path, students: int = 120, seed: int = 7) -> str:
    """Write all tables with nulls, NaNs, duplicates, conflicting rows, inconsistent formatting and boundary values."""
    rng = random.Random(seed)
    student_ids = [f"{i:05d}" for i in range(students)] + [
        "1",
        "00001 ",
        "a1",
        "A1",
        "9" * 101,
    ]
    ids_with_orphan = [*student_ids, "stranger"]
    sections = [f"sec-{i}" for i in range(12)]

    def pick(*values: object) -> object:
        return rng.choice(values)

    def pick_variant(*codes: str | None) -> str | None:
        code = rng.choice(codes)
        return code and pick(code, code, code.lower(), code.upper(), f"{code}  ")

    def inject_noise(default: object, *edge_cases: object) -> object:
        return default if rng.random() < 0.9 else rng.choice(edge_cases)

    def pick_term(*edge_cases: object) -> str | None:
        return pick_variant(
            inject_noise(
                pick(*TERMS, *["2022FA", "2023SP"] * 4), *MALFORMED_TERMS, *edge_cases
            )
        )

    def make_term_row(student_id: str, term: str) -> dict[str, object]:
        return make_enrolment(
            student_id,
            pick_variant(inject_noise(term, term, pick(*MALFORMED_TERMS))),
            term_order=inject_noise(
                get_term_order(term),
                get_term_order(term),
                0,
                -97,
                2**31 - 1,
                get_term_order(pick(*TERMS)),
            ),
            enrolled=pick_variant(inject_noise("Yes", "No", " Yes", None)),
            instructional_area=pick_variant(
                inject_noise("Semester Credit", "Adult Education", None)
            ),
            early_college=pick_variant(inject_noise("No", "No", "Yes", None)),
            gpa_cumulative=inject_noise(rng.randrange(41) / 10, NAN, None),
            retention_status=pick_variant(
                "New", "Transfer In", "Continuing", "Continuing", "Returning", None
            ),
            starting_cohort_term=pick_variant(term, "2017FA", "2017FA", "2018SP", None),
            home_college=pick_variant(*COLLEGES),
            gender=pick_variant("Female", "Male", "(Blank)", "", None),
            age_at_census=inject_noise(rng.randrange(17, 50), -1, 121, None),
            ethnicity=pick_variant(
                "Hispanic", "Black", "White", "Asian", "Multi", "", None
            ),
            star_eligibility=pick_variant("STR", "STAR", None),
            declared_degree=pick_variant(
                inject_noise(pick("AA", "AC", "BC", "AAS", "AGS", ""), "NA", None)
            ),
            full_or_part_time=pick_variant("Full-Time", "Part-Time", None),
            athletic_indicator=pick_variant("No", "No", "Yes", "", None),
            academic_plan=pick_variant(
                inject_noise(
                    "General", "Communications Technology-AAS", MESSY_TEXT, None
                )
            ),
        )

    def make_registration() -> tuple:
        registered_at = datetime(2022, 6, 1) + timedelta(hours=rng.randrange(5_000))
        section = pick_variant(
            inject_noise(pick(*sections, *[sections[0]] * 6), "unlisted", None)
        )
        status = pick_variant(inject_noise("E", "D", None))
        level = pick_variant(inject_noise("Cred", "NCRD", None))
        return (
            pick(*ids_with_orphan),
            pick_term(None),
            section,
            status,
            inject_noise(registered_at, None),
            level,
        )

    def make_test_result() -> tuple:
        test_name = pick_variant(
            *PLACEMENT_TESTS.values(), "SAT - Total", "Waiver", None
        )
        category = pick_variant(
            "SAT", "SAT", "SAT", "Placement", "Placement Test Waiver", None
        )
        score = inject_noise(float(rng.randrange(10, 800, 10)), 99.0, 100.0, NAN, None)
        return (
            pick(*ids_with_orphan),
            test_name,
            category,
            score,
            inject_noise(get_term_order(pick(*TERMS)), 0, None, None),
        )

    def make_aid_record(student_id: str) -> tuple:
        aid_type = pick_variant(inject_noise("Pell", "PELL2", None))
        return (
            student_id,
            aid_type,
            pick(*range(2019, 2025), None),
            pick_variant("Yes", "No", None),
        )

    def make_score_snapshot() -> tuple:
        score = pick(
            rng.randrange(11) / 10, rng.randrange(10_001) / 10_000, rng.random()
        )
        edge_cases = (0.42, 0.71, 0.57, 0.5, 0.12345, 0.99995, -0.1, 1.5, NAN, None)
        run_date = date(2023, 1, 1) + timedelta(days=rng.randrange(11))
        return (
            pick(*ids_with_orphan),
            pick_term(),
            run_date,
            pick_variant(*COLLEGES),
            inject_noise(inject_noise(score, *edge_cases), *edge_cases),
        )

    enrolment_keys = [
        (student_id, term)
        for student_id in student_ids
        for term in TERMS
        if rng.random() < 0.65
    ]
    tables = {
        "student_terms": [
            make_term_row(*key)
            for key in enrolment_keys
            + rng.sample(enrolment_keys, len(enrolment_keys) // 12)
        ],
        "student_degrees": [
            (pick(*ids_with_orphan), inject_noise(get_term_order(pick(*TERMS)), None))
            for _ in student_ids
        ],
        "registrations": [make_registration() for _ in student_ids * 25],
        "class_sections": [
            (
                pick_variant(section),
                inject_noise(
                    date(2022, 8, 1) + timedelta(days=rng.randrange(90)), None
                ),
            )
            for section in sections + sections[::2]
        ],
        "student_tests": [make_test_result() for _ in student_ids * 6],
        "financial_aid": [
            make_aid_record(student_id) for student_id in ids_with_orphan * 5
        ],
        "service_indicators": [
            (
                student_id,
                pick_term(None),
                pick_variant("Bridg", "Gw1", "Gwy", "Bridge", None),
            )
            for student_id in ids_with_orphan * 6
        ],
        "score_snapshots": [make_score_snapshot() for _ in student_ids * 20],
        "published_scores": [
            (
                student_id,
                pick_term(),
                pick("56.99999999999999", "", None),
                "Tier 2",
                pick_variant("TR", "", None),
            )
            for student_id in ids_with_orphan * 2
        ],
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }

    def add_load_timestamp(row: dict[str, object] | tuple) -> dict[str, object] | tuple:
        loaded_at = pick(*LOAD_DATES) + timedelta(hours=pick(0, 12, 24))
        return (
            {**row, "loaded_at": loaded_at}
            if isinstance(row, dict)
            else (*row, loaded_at)
        )

    load_logs = {
        log_name: [add_load_timestamp(row) for row in tables[name]]
        for name, log_name in LOAD_LOGS.items()
    }
    load_logs["student_term_loads"] += [
        add_load_timestamp(make_term_row(*key))
        for key in rng.sample(enrolment_keys, len(enrolment_keys) // 2)
    ]
    return write_tables(data_dir, **tables, **load_logs)
