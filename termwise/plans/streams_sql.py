"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from termwise.plans.features_sql import (
    BEST_SCORE_COLUMNS,
    COHORT_MEMBERS,
    CREDIT_ROWS,
    FIRST_REGISTRATION,
    TESTS,
    as_of_sql,
)
from termwise.plans.publishing_sql import unpublished
from termwise.plans.tiers_sql import PERCENTILE_TIERS, VALID_SCORES

UNSCORED_REGISTRANTS = unpublished(
    f"SELECT student_id, term FROM ({FIRST_REGISTRATION}) WHERE term IN ('2022FA', '2023SP')",
    term="term",
)

BEST_TEST_SCORES = f"""
SELECT student_id, {BEST_SCORE_COLUMNS}, count(*) FILTER (qualifies) AS count_tests,
       min(term_taken_order) FILTER (test_category = 'PLACEMENT TEST WAIVER') AS first_waiver_order
FROM ({TESTS}) GROUP BY student_id
"""

FIRST_AND_LAST_SCORES = f"""
SELECT student_id, start_term,
       min(run_date) AS first_run, first(score_1 ORDER BY run_date, score_1) AS first_score,
       max(run_date) AS last_run, first(score_1 ORDER BY run_date DESC, score_1) AS last_score
FROM ({VALID_SCORES}) GROUP BY ALL
"""

RETURNS_BY_TIER = f"""
SELECT start_term, home_college, tier, count(*) AS students, sum(score_1) AS expected,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM ({CREDIT_ROWS}) c WHERE c.student_id = t.student_id AND c.term = CASE
               WHEN start_term SIMILAR TO '[0-9]{{4}}SP' THEN left(start_term, 4) || 'FA'
               WHEN start_term SIMILAR TO '[0-9]{{4}}FA' THEN printf('%04dSP', try_cast(left(start_term, 4) AS INT) + 1)
           END
       )) AS returned
FROM ({PERCENTILE_TIERS}) t GROUP BY start_term, home_college, tier
"""

CURRENT_ROSTER = f"""
SELECT *, (
    SELECT max(loaded_at)::DATE FROM student_term_loads l
    WHERE l.student_id = m.student_id AND upper(rtrim(l.term, ' ')) = m.start_term
      AND upper(rtrim(l.instructional_area, ' ')) = 'SEMESTER CREDIT'
) AS loaded_on
FROM ({as_of_sql(COHORT_MEMBERS, "'infinity'::DATE", with_degrees=True)}) m
"""
