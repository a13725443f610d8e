"""DuckDB SQL equivalents of the data quality checks on the raw source records."""

from termwise.plans.features_sql import CREDIT_ROWS
from termwise.sources.schemas import DOUBLE, RECORD_SCHEMAS


def _quality_counts_sql(table: str) -> str:
    schema = RECORD_SCHEMAS[table]
    null_checks = [
        (
            f"coalesce(isnan({f.name}), true)"
            if f.dataType == DOUBLE
            else f"{f.name} IS NULL"
        )
        for f in schema
    ]
    id_column = next(
        (name for name in ("student_id", "colleague_id") if name in schema.names), None
    )
    is_invalid_term = "NOT coalesce(regexp_full_match(upper(rtrim(term, ' ')), '[0-9]{4}(SP|SU|FA)'), false)"
    is_unknown_section = """NOT EXISTS (
        SELECT 1 FROM class_sections s WHERE upper(rtrim(s.class_section, ' ')) = upper(rtrim(t.class_section, ' '))
    )"""
    is_orphan = f"{id_column} NOT IN (SELECT student_id FROM student_terms)"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           {" + ".join(f"count(*) FILTER ({condition})" for condition in null_checks)} AS null_cells,
           count(*) FILTER ({is_invalid_term if "term" in schema.names else "false"}) AS bad_terms,
           count(*) FILTER ({is_orphan if id_column else "false"}) AS orphan_rows,
           count(*) FILTER ({is_unknown_section if table == "registrations" else "false"}) AS unknown_sections
    FROM {table} t
    """


SOURCE_QUALITY_COUNTS = " UNION ALL ".join(map(_quality_counts_sql, RECORD_SCHEMAS))

CONFLICTING_STUDENT_TERMS = f"""
SELECT student_id, term, count(*) AS row_count, count(DISTINCT c) AS version_count
FROM ({CREDIT_ROWS}) c GROUP BY student_id, term HAVING version_count > 1
"""

STUDENTS_PER_COLLEGE = f"""
SELECT if(term = '2022FA', 'production', 'training') AS run_name, term, home_college,
       count(DISTINCT student_id) AS students
FROM ({CREDIT_ROWS}) WHERE term IN ('2020SP', '2021SP', '2022SP', '2022FA', '2023SP') GROUP BY ALL
"""

ARCHIVED_SCORES = "SELECT student_id, start_term, run_date, home_college, score_1 FROM score_snapshots"
