"""Schema definitions and validation for the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from stored data or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def check_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaMismatchError` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != expected:
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")


# Student record tables used to build features.
RECORD_SCHEMAS = {
    "student_terms": build_schema(
        student_id=TEXT,
        term=TEXT,
        term_order=INT,
        enrolled=TEXT,
        instructional_area=TEXT,
        early_college=TEXT,
        gpa_cumulative=DOUBLE,
        retention_status=TEXT,
        starting_cohort_term=TEXT,
        home_college=TEXT,
        gender=TEXT,
        age_at_census=INT,
        ethnicity=TEXT,
        star_eligibility=TEXT,
        declared_degree=TEXT,
        full_or_part_time=TEXT,
        athletic_indicator=TEXT,
        academic_plan=TEXT,
    ),
    "student_degrees": build_schema(student_id=TEXT, term_order=INT),
    "registrations": build_schema(
        colleague_id=TEXT,
        term=TEXT,
        class_section=TEXT,
        status=TEXT,
        status_date=TimestampNTZType(),
        academic_level=TEXT,
    ),
    "class_sections": build_schema(class_section=TEXT, start_date=DATE),
    "student_tests": build_schema(
        student_id=TEXT,
        test=TEXT,
        test_category=TEXT,
        high_score=DOUBLE,
        term_taken_order=INT,
    ),
    "financial_aid": build_schema(
        student_id=TEXT, federal_id=TEXT, aid_year=INT, pell_candidacy=TEXT
    ),
    "service_indicators": build_schema(student_id=TEXT, term=TEXT, reason=TEXT),
}

# Maps a record table to its load log, if any, which tracks when each row was loaded into the source database.
LOAD_LOGS = {
    "student_terms": "student_term_loads",
    "student_tests": "student_test_loads",
    "financial_aid": "financial_aid_loads",
}

SCHEMAS = {
    **RECORD_SCHEMAS,
    **{
        log: StructType(
            [*RECORD_SCHEMAS[table], StructField("loaded_at", TimestampNTZType())]
        )
        for table, log in LOAD_LOGS.items()
    },
    "score_snapshots": build_schema(
        student_id=TEXT,
        start_term=TEXT,
        run_date=DATE,
        home_college=TEXT,
        score_1=DOUBLE,
    ),
    "published_scores": build_schema(
        student_id=TEXT, term=TEXT, retention_score=TEXT, tier=TEXT, hc=TEXT
    ),
}
