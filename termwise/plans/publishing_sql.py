"""DuckDB SQL equivalents of the publishing queries' outputs."""

from termwise.plans.features_sql import COHORT_MEMBERS
from termwise.plans.tiers_sql import (
    FIRST_SCORES,
    OVERRIDDEN_TIERS,
    with_overridden_tiers,
)


def unpublished(query: str, term: str = "start_term") -> str:
    """Anti-join a query against ``published_scores`` on student and term to keep only unpublished rows."""
    return f"""
    SELECT * FROM ({query}) r WHERE NOT EXISTS (
        SELECT 1 FROM published_scores p WHERE p.student_id = r.student_id AND upper(rtrim(p.term, ' ')) = r.{term}
    )
    """


def _dashboard_rows_sql(tiers_query: str) -> str:
    return f"""
    SELECT student_id, start_term AS term,
           (score_1::VARCHAR::DECIMAL(5, 4) * 100)::DECIMAL(5, 2)::VARCHAR AS retention_score, tier, home_college AS hc
    FROM ({tiers_query}) WHERE greatest(length(student_id), length(start_term), length(home_college)) <= 100
    """


UNSCORED_STUDENTS = unpublished(
    f"SELECT student_id, start_term, home_college FROM ({COHORT_MEMBERS}) WHERE start_term IN ('2022FA', '2023SP')"
)

PUBLISHED_COVERAGE = f"""
SELECT start_term, home_college, count(*) AS students, count(*) FILTER (listings = 0) AS unpublished,
       count(*) FILTER (listings > 1) AS listed_repeatedly, count(*) FILTER (tiers > 1) AS contradicting_tiers
FROM (
    SELECT c.*, count(p.student_id) AS listings, count(DISTINCT upper(rtrim(tier, ' '))) AS tiers
    FROM ({COHORT_MEMBERS}) c
    LEFT JOIN published_scores p ON p.student_id = c.student_id AND upper(rtrim(p.term, ' ')) = c.start_term
    WHERE start_term IN ('2022FA', '2023SP') GROUP BY ALL
)
GROUP BY ALL
"""

REPLACED_TERMS = _dashboard_rows_sql(OVERRIDDEN_TIERS)

MERGED_TERMS = f"""
SELECT student_id, term, retention_score, tier, hc FROM published_scores
UNION ALL {_dashboard_rows_sql(with_overridden_tiers(unpublished(FIRST_SCORES)))}
"""

SPRING_DASHBOARD_TABLE = (
    f"SELECT * EXCLUDE (term) FROM ({REPLACED_TERMS}) WHERE term = '2023SP'"
)
