"""DuckDB SQL equivalents of the feature queries, using joins and subqueries where Spark uses window functions."""

STUDENT_TERMS = """
SELECT student_id, term_order, age_at_census,
       CASE WHEN NOT isnan(gpa_cumulative) THEN gpa_cumulative END AS gpa_cumulative,
       upper(rtrim(COLUMNS(* EXCLUDE (student_id, term_order, age_at_census, gpa_cumulative)), ' '))
FROM student_terms
"""

CREDIT_ROWS = f"SELECT * FROM ({STUDENT_TERMS}) WHERE enrolled = 'YES' AND instructional_area = 'SEMESTER CREDIT'"

CREDIT_TERMS = f"SELECT DISTINCT student_id, term_order FROM ({CREDIT_ROWS})"

MAIN_TERM_ENROLMENTS = f"""
SELECT DISTINCT student_id, term AS start_term, term_order FROM ({CREDIT_ROWS}) WHERE right(term, 2) IN ('SP', 'FA')
"""

COHORT_ROWS = f"""
SELECT c.* RENAME (term AS start_term)
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM ({CREDIT_ROWS})) QUALIFY count(*) OVER (PARTITION BY student_id, term) = 1
) c
WHERE early_college = 'NO' AND declared_degree <> 'NA'
  AND (term IN ('2018FA', '2019FA', '2020FA', '2021FA', '2022FA')
       OR term IN ('2020SP', '2021SP', '2022SP', '2023SP')
          AND academic_plan NOT IN ('COMMUNICATIONS TECHNOLOGY-AAS', 'ELECTRIC CONSTRUCTION TECH-AAS'))
  AND NOT EXISTS (SELECT 1 FROM student_degrees d WHERE d.student_id = c.student_id AND d.term_order = c.term_order)
"""

COHORT_MEMBERS = (
    f"SELECT student_id, start_term, term_order, home_college FROM ({COHORT_ROWS})"
)

COHORT_FUNNEL = f"""
SELECT start_term, status, count(DISTINCT student_id) AS students
FROM (
    SELECT student_id, term AS start_term, CASE
        WHEN count(*) OVER (PARTITION BY student_id, term) > 1 THEN 'conflicting_rows'
        WHEN early_college IS DISTINCT FROM 'NO' THEN 'early_college'
        WHEN coalesce(declared_degree, 'NA') = 'NA' THEN 'no_degree_declared'
        WHEN term LIKE '%SP' AND coalesce(
            academic_plan IN ('COMMUNICATIONS TECHNOLOGY-AAS', 'ELECTRIC CONSTRUCTION TECH-AAS'), true
        ) THEN 'excluded_plan'
        WHEN EXISTS (SELECT 1 FROM student_degrees d WHERE d.student_id = c.student_id AND d.term_order = c.term_order)
            THEN 'graduated'
        ELSE 'in_cohort' END AS status
    FROM (SELECT DISTINCT * FROM ({CREDIT_ROWS})) c
    WHERE term IN ('2018FA', '2019FA', '2020SP', '2020FA', '2021SP', '2021FA', '2022SP', '2022FA', '2023SP')
)
GROUP BY ALL
"""

ENCODED_ATTRIBUTES = f"""
SELECT student_id, start_term, home_college,
       if(retention_status IN ('NEW', 'TRANSFER IN') OR starting_cohort_term = start_term, 1, 0) AS new_student,
       if(home_college = 'DA', 1, 0) AS hc_da, if(home_college = 'KK', 1, 0) AS hc_kk,
       if(home_college = 'MX', 1, 0) AS hc_mx, if(home_college = 'OH', 1, 0) AS hc_oh,
       if(home_college = 'TR', 1, 0) AS hc_tr, if(home_college = 'WR', 1, 0) AS hc_wr,
       if(home_college <> 'HW', 1 - hc_da - hc_kk - hc_mx - hc_oh - hc_tr - hc_wr, 0) AS hc_other,
       if(gender = 'MALE', 1, 0) AS gender_male, if(gender = '(BLANK)', 1, 0) AS gender_unknown,
       coalesce(age_at_census, 0) AS age,
       if(ethnicity = 'BLACK', 1, 0) AS eth_black, if(ethnicity = 'ASIAN', 1, 0) AS eth_asian,
       if(ethnicity = 'WHITE', 1, 0) AS eth_white,
       if(ethnicity <> 'HISPANIC', 1 - eth_black - eth_asian - eth_white, 0) AS eth_other,
       if(star_eligibility = 'STR', 1, 0) AS star_status,
       if(declared_degree IN ('AC', 'BC'), 1, 0) AS deg_cert,
       if(declared_degree IN ('AAS', 'AGS'), 1, 0) AS deg_terminal,
       if(full_or_part_time = 'FULL-TIME', 1, 0) AS ft,
       if(athletic_indicator = 'NO', 0, 1) AS athletic_indicator
FROM ({COHORT_ROWS})
"""

NEXT_TERM_LABEL = f"""
SELECT e.*, EXISTS (
    SELECT 1 FROM ({CREDIT_TERMS}) n
    WHERE n.student_id = e.student_id AND n.term_order = e.term_order::BIGINT + if(e.start_term LIKE '%SP', 99, 1)
)::INT AS retained
FROM ({MAIN_TERM_ENROLMENTS}) e
"""

PRIOR_TERM_GPA = f"""
WITH graded AS (SELECT student_id, term_order, max(gpa_cumulative) AS gpa FROM ({CREDIT_ROWS}) GROUP BY ALL)
SELECT now.student_id, now.term_order, earlier.gpa AS gpa_at_start
FROM graded now ASOF LEFT JOIN graded earlier
  ON now.student_id = earlier.student_id AND now.term_order > earlier.term_order
"""

REGISTRATION_OFFSETS = """
SELECT colleague_id AS student_id, upper(rtrim(term, ' ')) AS term,
       (status_date::DATE - (
           SELECT max(start_date) FROM class_sections s
           WHERE upper(rtrim(s.class_section, ' ')) = upper(rtrim(r.class_section, ' '))
       ))::INT AS days
FROM registrations r
WHERE upper(rtrim(status, ' ')) = 'E' AND upper(rtrim(academic_level, ' ')) = 'CRED' AND r.term IS NOT NULL
"""

FIRST_REGISTRATION = f"SELECT student_id, term, min(days) AS first_reg FROM ({REGISTRATION_OFFSETS}) GROUP BY ALL"

TESTS = """
SELECT *, test IN ('ALEKS PPL - MATH', 'ACT - COMPOSITE', 'CCCRTW - WRITING')
          OR test_category = 'SAT' AND high_score >= 100 AS qualifies
FROM (
    SELECT student_id, upper(rtrim(test, ' ')) AS test, upper(rtrim(test_category, ' ')) AS test_category,
           CASE WHEN NOT isnan(high_score) THEN high_score END AS high_score, term_taken_order
    FROM student_tests
)
"""

BEST_SCORE_COLUMNS = """
max(high_score) FILTER (qualifies AND test = 'ALEKS PPL - MATH') AS aleks,
max(high_score) FILTER (qualifies AND test = 'SAT - NEW - EVIDENCE BASED READ & WRITING') AS sat_english,
max(high_score) FILTER (qualifies AND test = 'SAT - NEW - MATH SECTION SCORE SAT') AS sat_math,
max(high_score) FILTER (qualifies AND test = 'ACT - COMPOSITE') AS act_composite,
max(high_score) FILTER (qualifies AND test = 'CCCRTW - WRITING') AS cccrtw
"""

NUMBERED_TESTS = f"""
SELECT student_id,
       (row_number() OVER (
           PARTITION BY student_id ORDER BY term_taken_order NULLS FIRST, test NULLS FIRST, high_score NULLS FIRST
       ))::INT AS test_number,
       test, high_score, term_taken_order
FROM ({TESTS}) WHERE qualifies
"""

BEST_SCORES_TO_DATE = f"""
SELECT e.student_id, e.term_order, (count(term_taken_order) > 0)::INT AS ptest_exists, {BEST_SCORE_COLUMNS},
       if(count(term_taken_order) > 0, count(*), 0) AS count_tests
FROM ({CREDIT_TERMS}) e
LEFT JOIN (SELECT * REPLACE (if(term_taken_order IS NULL, NULL, high_score) AS high_score) FROM ({TESTS})) t
  ON t.student_id = e.student_id AND qualifies AND coalesce(term_taken_order <= e.term_order, true)
GROUP BY e.student_id, e.term_order
"""

HISTORY_FLAGS = f"""
SELECT e.*,
       EXISTS (SELECT 1 FROM ({TESTS}) t WHERE t.student_id = e.student_id
               AND test_category = 'PLACEMENT TEST WAIVER' AND term_taken_order <= e.term_order)::INT AS test_waiver,
       EXISTS (SELECT 1 FROM ({STUDENT_TERMS}) t WHERE t.student_id = e.student_id
               AND enrolled = 'YES' AND early_college = 'YES')::INT AS ever_early_college,
       EXISTS (SELECT 1 FROM financial_aid a WHERE a.student_id = e.student_id
               AND upper(rtrim(federal_id, ' ')) = 'PELL' AND upper(rtrim(pell_candidacy, ' ')) = 'YES'
               AND aid_year = try_cast(regexp_extract(start_term, '^[0-9]{{4}}') AS INT)
                              + (start_term LIKE '%FA')::INT)::INT AS pell_eligible
FROM ({MAIN_TERM_ENROLMENTS}) e
"""


def programme_flag_sql(term_expr: str) -> str:
    """Build the gateway/bridge flag expression from the given term's service indicators.

    The enclosing query must provide a table aliased ``c`` with ``student_id``, ``home_college`` and ``new_student``.
    """
    return f"""
    if(c.home_college = 'TR' AND EXISTS (
        SELECT 1 FROM service_indicators i
        WHERE i.student_id = c.student_id AND upper(rtrim(i.term, ' ')) = {term_expr}
          AND (upper(rtrim(reason, ' ')) = 'BRIDG' OR upper(rtrim(reason, ' ')) IN ('GW1', 'GWY') AND c.new_student = 1)
    ), 1, 0)
    """


def with_z_scores(query: str, window_spec: str = "") -> str:
    """Extend a query with each test's z-score over ``window_spec`` and the maximum of the five z-scores."""
    test_columns = ("aleks", "sat_english", "sat_math", "act_composite", "cccrtw")
    z_score_exprs = ", ".join(
        f"if(min({test}) OVER w = max({test}) OVER w, {test} - {test},"
        f" ({test} - avg({test}) OVER w) / stddev_pop({test}) OVER w) AS {test}_scaled"
        for test in test_columns
    )
    max_score_expr = f"greatest({', '.join(f'{test}_scaled' for test in test_columns)}) AS max_placement_score"
    return f"SELECT *, {max_score_expr} FROM (SELECT *, {z_score_exprs} FROM ({query}) WINDOW w AS ({window_spec}))"


GATEWAY_BRIDGE_FLAG = f"""
SELECT student_id, start_term, {programme_flag_sql("if(c.start_term LIKE '%SP', '2023SP', '2022FA')")} AS gateway_bridge
FROM ({ENCODED_ATTRIBUTES}) c
"""

FEATURES_AS_OF_TERM = f"""
SELECT student_id, start_term, gpa_at_start,
       EXISTS (SELECT 1 FROM ({STUDENT_TERMS}) t WHERE t.student_id = c.student_id AND enrolled = 'YES'
               AND early_college = 'YES' AND t.term_order <= c.term_order)::INT AS early_college_to_date,
       {programme_flag_sql("c.start_term")} AS gateway_bridge_in_term
FROM (
    SELECT a.*, term_order, gpa_at_start
    FROM ({ENCODED_ATTRIBUTES}) a
    JOIN ({COHORT_MEMBERS}) USING (student_id, start_term)
    JOIN ({PRIOR_TERM_GPA}) USING (student_id, term_order)
) c
"""

BEST_PLACEMENT_SCORE = f"""
SELECT student_id, term_order, COLUMNS('_scaled$'), max_placement_score
FROM ({with_z_scores(BEST_SCORES_TO_DATE, "PARTITION BY term_order")})
"""

ALL_FEATURES_BY_ORDER = f"""
SELECT student_id, start_term, term_order, gpa_at_start, gpa_cumulative, retained, new_student, ptest_exists,
       aleks, sat_english, sat_math, act_composite, cccrtw, count_tests, test_waiver,
       home_college, COLUMNS('^hc_'), first_reg, gender_male, gender_unknown, age, COLUMNS('^eth_'),
       star_status, deg_cert, deg_terminal, ft, ever_early_college, athletic_indicator, pell_eligible, gateway_bridge
FROM (SELECT student_id, start_term, term_order, gpa_cumulative FROM ({COHORT_ROWS}))
JOIN ({ENCODED_ATTRIBUTES}) USING (student_id, start_term)
JOIN ({GATEWAY_BRIDGE_FLAG}) USING (student_id, start_term)
JOIN ({NEXT_TERM_LABEL}) USING (student_id, start_term, term_order)
JOIN ({HISTORY_FLAGS}) USING (student_id, start_term, term_order)
JOIN ({PRIOR_TERM_GPA}) USING (student_id, term_order)
JOIN ({BEST_SCORES_TO_DATE}) USING (student_id, term_order)
LEFT JOIN (SELECT * RENAME (term AS start_term) FROM ({FIRST_REGISTRATION})) USING (student_id, start_term)
"""

ALL_FEATURES = f"SELECT * EXCLUDE (term_order) FROM ({ALL_FEATURES_BY_ORDER})"

SPRING_FEATURES = f"SELECT * EXCLUDE (gpa_cumulative) FROM ({ALL_FEATURES}) WHERE start_term LIKE '%SP'"

FALL_FEATURES = f"SELECT * EXCLUDE (gpa_at_start, gateway_bridge) FROM ({ALL_FEATURES}) WHERE start_term LIKE '%FA'"


def as_of_sql(query: str, as_of_date: str, with_degrees: bool = False) -> str:
    """Wrap a query so that it reads a point-in-time view of the source tables.

    ``as_of_date`` is a SQL expression and may reference the row's ``student`` column.
    """

    def filter_as_of(
        table: str, id_column: str = "student_id", timestamp_column: str = "loaded_at"
    ) -> str:
        source_query = f"SELECT *, {id_column} AS student FROM {table}"
        return f"SELECT * EXCLUDE (student) FROM ({source_query}) WHERE {timestamp_column}::DATE <= {as_of_date}"

    return f"""
    WITH student_terms AS (
        SELECT * EXCLUDE (loaded_at) FROM ({filter_as_of("student_term_loads")})
        QUALIFY loaded_at = max(loaded_at) OVER (
            PARTITION BY student_id, upper(rtrim(term, ' ')), upper(rtrim(instructional_area, ' '))
        )
    ),
    student_tests AS ({filter_as_of("student_test_loads")}),
    financial_aid AS ({filter_as_of("financial_aid_loads")}),
    registrations AS ({filter_as_of("main.registrations", "colleague_id", "status_date")}),
    student_degrees AS (SELECT * FROM main.student_degrees WHERE {with_degrees})
    SELECT * FROM ({query})
    """


_FEATURES_TO_DATE = f"""
SELECT f.* REPLACE (early_college_to_date AS ever_early_college)
FROM ({ALL_FEATURES_BY_ORDER}) f JOIN ({FEATURES_AS_OF_TERM}) USING (student_id, start_term)
"""

_FALL_FEATURES_AT_TERM_START = " UNION ALL ".join(
    f"""SELECT * FROM ({as_of_sql(_FEATURES_TO_DATE, f"DATE '{year}-08-19'")}) WHERE start_term = '{year}FA'"""
    for year in range(2018, 2023)
)

POINT_IN_TIME_FALL_FEATURES = f"""
SELECT * EXCLUDE (term_order, gpa_cumulative, gateway_bridge) REPLACE (EXISTS (
    SELECT 1 FROM ({CREDIT_TERMS}) n WHERE n.student_id = f.student_id AND n.term_order = f.term_order::BIGINT + 1
)::INT AS retained)
FROM ({_FALL_FEATURES_AT_TERM_START}) f
"""

PERSISTENCE_CURVE = f"""
WITH RECURSIVE main_terms AS (SELECT * FROM ({CREDIT_TERMS}) WHERE term_order > 0 AND term_order % 100 IN (2, 3)),
reached AS (
    SELECT student_id, min(term_order) AS entry_order, min(term_order) AS term_order, 0 AS step
    FROM main_terms GROUP BY student_id
    UNION ALL
    SELECT r.student_id, entry_order, m.term_order, step + 1
    FROM reached r JOIN main_terms m
      ON m.student_id = r.student_id AND m.term_order = r.term_order::BIGINT + if(r.term_order % 100 = 2, 1, 99)
)
SELECT entry_order, step, count(*) AS students,
       count(*) / first(count(*)) OVER (PARTITION BY entry_order ORDER BY step) AS share
FROM reached GROUP BY entry_order, step
"""
