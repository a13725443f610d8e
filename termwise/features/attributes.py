"""Encode a student's college, demographics and programme as a fixed set of 0/1 flags."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termwise.features.cohort import KEY_COLUMNS

IS_NEW_STUDENT = (
    "retention_status IN ('NEW', 'TRANSFER IN') OR starting_cohort_term = start_term"
)

# SQL condition for each flag, evaluated on a normalized credit row. Nulls match no condition, except
# that a null athletic indicator counts as an athlete. The reference categories, which have no flag,
# are college HW, female, Hispanic and a transfer degree.
FLAG_EXPRESSIONS = {
    "new_student": IS_NEW_STUDENT,
    **{
        f"hc_{college.lower()}": f"home_college = '{college}'"
        for college in ("DA", "KK", "MX", "OH", "TR", "WR")
    },
    "hc_other": "home_college NOT IN ('DA', 'HW', 'KK', 'MX', 'OH', 'TR', 'WR')",
    "gender_male": "gender = 'MALE'",
    "gender_unknown": "gender = '(BLANK)'",
    **{
        f"eth_{ethnicity.lower()}": f"ethnicity = '{ethnicity}'"
        for ethnicity in ("BLACK", "ASIAN", "WHITE")
    },
    "eth_other": "ethnicity NOT IN ('BLACK', 'HISPANIC', 'WHITE', 'ASIAN')",
    "star_status": "star_eligibility = 'STR'",
    "deg_cert": "declared_degree IN ('AC', 'BC')",
    "deg_terminal": "declared_degree IN ('AAS', 'AGS')",
    "ft": "full_or_part_time = 'FULL-TIME'",
    "athletic_indicator": "athletic_indicator IS DISTINCT FROM 'NO'",
}

COLLEGE_FLAGS = tuple(name for name in FLAG_EXPRESSIONS if name.startswith("hc_"))
DEMOGRAPHIC_FEATURES = (
    "gender_male",
    "gender_unknown",
    "age",
    *[name for name in FLAG_EXPRESSIONS if name.startswith("eth_")],
)
PROGRAMME_FLAGS = ("star_status", "deg_cert", "deg_terminal", "ft")


def with_flags(cohort_df: DataFrame) -> DataFrame:
    """Replace the cohort's categorical columns with flags, keeping ``home_college``. A null age becomes 0."""
    return cohort_df.selectExpr(
        *KEY_COLUMNS,
        "term_order",
        "home_college",
        "gpa_cumulative",
        "coalesce(age_at_census, 0) AS age",
        *[
            f"IF({condition}, 1, 0) AS {name}"
            for name, condition in FLAG_EXPRESSIONS.items()
        ],
    )
