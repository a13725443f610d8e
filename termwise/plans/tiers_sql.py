"""Ranking and tier assignment in plain DuckDB SQL, using window functions partitioned by college."""

from termwise.plans.features_sql import STUDENT_TERMS, programme_flag_sql

VALID_SCORES = """
SELECT student_id, upper(rtrim(start_term, ' ')) AS start_term, run_date,
       upper(rtrim(home_college, ' ')) AS home_college, score_1
FROM score_snapshots WHERE score_1 BETWEEN 0 AND 1 AND NOT isnan(score_1)
"""

FIRST_SCORES = f"""
SELECT * FROM ({VALID_SCORES})
QUALIFY row_number() OVER (PARTITION BY student_id, start_term ORDER BY run_date, score_1, home_college NULLS LAST) = 1
"""

# Tier 1 and Tier 2 percentile cutoffs for each college.
_CUTOFFS = """MAP {
    'DA': [0.22, 0.55], 'HW': [0.16, 0.54], 'KK': [0.16, 0.54], 'MX': [0.05, 0.29],
    'OH': [0.16, 0.54], 'TR': [0.14, 0.87], 'WR': [0.09, 0.32]
}[home_college]"""


def _tier_sql(column: str, cutoffs: str = _CUTOFFS) -> str:
    lower, upper = (f"({cutoffs})[{index}]::DOUBLE" for index in (1, 2))
    return f"CASE WHEN {column} < {lower} THEN 'Tier 1' WHEN {column} < {upper} THEN 'Tier 2' ELSE 'Tier 3' END"


def _percentile_sql(keys: str) -> str:
    return f"""
    CASE WHEN home_college IS NOT NULL THEN
        (rank() OVER (PARTITION BY {keys} ORDER BY score_1) + count(*) OVER (PARTITION BY {keys} ORDER BY score_1))
        / 2 / count(*) OVER (PARTITION BY {keys})
    END
    """


def with_percentiles(scores_sql: str) -> str:
    """Return SQL that computes percentiles for the given first scores within each start term and college."""
    percentile = _percentile_sql("start_term, home_college")
    return f"SELECT student_id, start_term, home_college, score_1, {percentile} AS hc_percentile FROM ({scores_sql})"


def with_overridden_tiers(
    scores_sql: str, tier_expr: str = _tier_sql("hc_percentile")
) -> str:
    """Return SQL that ranks and tiers the given first scores, forcing Gateway/Bridge students into Tier 1."""
    return f"""
    SELECT *, if(gateway_bridge = 1, 'Tier 1', {tier_expr}) AS tier
    FROM (
        SELECT * EXCLUDE (new_student), {programme_flag_sql("c.start_term")} AS gateway_bridge
        FROM (
            SELECT *, EXISTS (
                SELECT 1 FROM ({STUDENT_TERMS}) t WHERE t.student_id = s.student_id AND t.term = s.start_term
                AND (retention_status IN ('NEW', 'TRANSFER IN') OR starting_cohort_term = t.term)
            )::INT AS new_student
            FROM ({with_percentiles(scores_sql)}) s
        ) c
    )
    """


PERCENTILES = with_percentiles(FIRST_SCORES)

PERCENTILE_TIERS = (
    f"SELECT *, {_tier_sql('hc_percentile')} AS tier FROM ({PERCENTILES})"
)

OVERRIDDEN_TIERS = with_overridden_tiers(FIRST_SCORES)

MIXED_BASIS_TIERS = with_overridden_tiers(
    FIRST_SCORES,
    f"if(home_college = 'OH', {_tier_sql('score_1', '[0.42, 0.71]')}, {_tier_sql('hc_percentile')})",
)

TIER_COUNTS = f"""
SELECT start_term, home_college, tier, count(*) AS students,
       count(*) FILTER (tier <> {_tier_sql("hc_percentile")}) AS moved_up
FROM ({OVERRIDDEN_TIERS}) GROUP BY ALL
"""

LATE_REGISTRANT_TIERS = f"""
WITH scores AS ({FIRST_SCORES}),
late_runs AS (
    SELECT DISTINCT start_term, run_date AS as_of FROM scores
    QUALIFY run_date > min(run_date) OVER (PARTITION BY start_term)
),
ranked AS (
    SELECT student_id, start_term, run_date, home_college,
           {_percentile_sql("start_term, home_college, as_of, run_date")} AS batch_percentile,
           {_percentile_sql("start_term, home_college, as_of")} AS cohort_percentile
    FROM scores JOIN late_runs USING (start_term) WHERE run_date <= as_of
    QUALIFY run_date = as_of
)
SELECT *, {_tier_sql("batch_percentile")} AS batch_tier, {_tier_sql("cohort_percentile")} AS cohort_tier FROM ranked
"""

HIGHEST_RISK_STUDENTS = f"""
SELECT start_term, home_college,
       (row_number() OVER (PARTITION BY start_term, home_college ORDER BY score_1, student_id))::INT AS place,
       student_id, score_1
FROM ({FIRST_SCORES}) QUALIFY place <= 100
"""

SCORE_HISTOGRAM = f"""
WITH scores AS (SELECT start_term, home_college, score_1::VARCHAR::DECIMAL(5, 4) AS score FROM ({FIRST_SCORES})),
spans AS (
    SELECT start_term, home_college, min(score) AS lowest,
           greatest(ceil((max(score) - min(score)) * 10), 1)::INT AS last_bin
    FROM scores GROUP BY ALL
),
bins AS (
    SELECT *, lowest + 0.1 * (bin - 1) AS lo, lowest + 0.1 * bin AS hi
    FROM (SELECT *, unnest(generate_series(1, last_bin))::INT AS bin FROM spans)
)
SELECT start_term, home_college, bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi,
       (SELECT count(*) FROM scores s
        WHERE s.start_term = b.start_term AND s.home_college IS NOT DISTINCT FROM b.home_college
          AND score >= b.lo AND (score < b.hi OR bin = last_bin)) AS students
FROM bins b
"""

CUTOFF_SWEEP = f"""
SELECT start_term, home_college, cutoff,
       count(*) FILTER (hc_percentile < cutoff / 100) AS by_percentile,
       max(score_1) FILTER (hc_percentile < cutoff / 100) AS highest_score,
       coalesce(sum(1 - score_1) FILTER (hc_percentile < cutoff / 100), 0) AS expected_leavers,
       count(*) FILTER (score_1 < cutoff / 100) AS by_score
FROM (SELECT *, unnest(generate_series(1, 99))::INT AS cutoff FROM ({PERCENTILES}))
WHERE home_college IN ('DA', 'HW', 'KK', 'MX', 'OH', 'TR', 'WR') GROUP BY ALL
"""
