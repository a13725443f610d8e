"""DuckDB SQL reference implementations of the evaluation queries, using standard formulas on student-level rows."""

from termwise.plans.features_sql import (
    COHORT_MEMBERS,
    COHORT_ROWS,
    CREDIT_ROWS,
    NEXT_TERM_LABEL,
    SPRING_FEATURES,
    as_of_sql,
)
from termwise.plans.tiers_sql import FIRST_SCORES, OVERRIDDEN_TIERS

SCORES_WITH_ACTUALS = f"""
SELECT student_id, start_term, s.home_college, score_1, (score_1 > 0.5)::INT AS label,
       (a.retained IS NOT NULL)::INT AS in_cohort, coalesce(a.retained, 0) AS retained
FROM ({FIRST_SCORES}) s
LEFT JOIN (FROM ({COHORT_MEMBERS}) JOIN ({NEXT_TERM_LABEL}) USING (student_id, start_term, term_order)) a
USING (student_id, start_term)
"""


def _metrics_sql(source_sql: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, count(*) AS students, avg(retained) AS retained_rate, avg(score_1) AS mean_score,
           count(*) FILTER (in_cohort = 0) AS unmatched,
           count(*) FILTER (retained = 1 AND label = 1) AS tp, count(*) FILTER (retained = 0 AND label = 1) AS fp,
           count(*) FILTER (retained = 1 AND label = 0) AS fn, count(*) FILTER (retained = 0 AND label = 0) AS tn,
           tp + fn AS positives, fp + tn AS negatives, avg((retained = label)::INT) AS accuracy,
           avg(retained) FILTER (label = 1) AS precision, avg(label) FILTER (retained = 1) AS recall,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
           avg(label) * avg(retained) + (1 - avg(label)) * (1 - avg(retained)) AS by_chance,
           (accuracy - by_chance) / nullif(1 - by_chance, 0) AS kappa,
           nullif(corr(label, retained), 'NaN'::DOUBLE) AS mcc,
           (sum(mid_rank * retained) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
           avg((score_1 - retained) ** 2) AS brier, avg((0.61 - retained) ** 2) AS brier_reference,
           1 - brier / brier_reference AS brier_skill
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM ({source_sql}) WINDOW w AS (PARTITION BY {group_by} ORDER BY score_1)
    )
    GROUP BY {group_by}
    """


def _calibration_sql(bins: int, low: str, high: str) -> str:
    return f"""
    WITH scores AS (SELECT *, score_1::VARCHAR::DECIMAL(25, 24) AS exact FROM ({SCORES_WITH_ACTUALS})),
    bins AS (
        SELECT start_term, {low} AS low, {high} AS high, unnest(generate_series(1, {bins}))::INT AS bin
        FROM scores GROUP BY start_term
    )
    SELECT b.start_term, bin, low + (bin - 1) * (high - low) / {bins} AS lo, low + bin * (high - low) / {bins} AS hi,
           count(score_1) AS students, avg(score_1) AS mean_score, avg(retained) AS retained_rate
    FROM bins b LEFT JOIN scores s ON s.start_term = b.start_term
     AND (exact - low) * {bins} > (bin - 1) * (high - low) AND (exact - low) * {bins} <= bin * (high - low)
    GROUP BY ALL
    """


TERM_METRICS = _metrics_sql(SCORES_WITH_ACTUALS, "start_term")

CLASSIFICATION_METRICS = f"""
SELECT start_term, students, accuracy, precision, recall, f1, kappa, mcc FROM ({TERM_METRICS})
"""

CONFUSION_MATRIX = f"""
SELECT start_term, unnest([0, 1]) AS retained, unnest([tn, fn]) AS predicted_0, unnest([fp, tp]) AS predicted_1
FROM ({TERM_METRICS})
"""

ROC_AUC = f"SELECT start_term, positives, negatives, auc FROM ({TERM_METRICS})"

BRIER_SKILL = f"SELECT start_term, students, brier, brier_reference, brier_skill FROM ({TERM_METRICS})"

SPRING_EVALUATION = f"""
SELECT start_term, students, unmatched, tp, fp, fn, tn, accuracy, precision, recall, auc,
       round_even(brier, 3) AS brier, round_even(brier_reference, 3) AS brier_reference,
       round_even(brier_skill, 3) AS brier_skill
FROM ({TERM_METRICS}) WHERE start_term LIKE '%SP'
"""

THRESHOLD_CURVES = f"""
SELECT DISTINCT start_term, score_1 AS threshold,
       count(*) FILTER (retained = 1) OVER at_or_above AS tp, count(*) FILTER (retained = 0) OVER at_or_above AS fp,
       tp / nullif(count(*) FILTER (retained = 1) OVER term, 0) AS recall,
       fp / nullif(count(*) FILTER (retained = 0) OVER term, 0) AS false_positive_rate,
       tp / (tp + fp) AS precision
FROM ({SCORES_WITH_ACTUALS})
WINDOW term AS (PARTITION BY start_term), at_or_above AS (PARTITION BY start_term ORDER BY score_1 DESC)
"""

FIXED_CALIBRATION = _calibration_sql(10, "0", "1")

RANGE_CALIBRATION = _calibration_sql(9, "min(exact)", "max(exact)")

_SUBGROUP_ROWS = f"""
SELECT score_1, label, in_cohort, retained,
       unnest(['home_college', 'gender', 'ethnicity', 'full_or_part_time']) AS dimension,
       unnest([c.home_college, gender, ethnicity, full_or_part_time]) AS category
FROM ({SCORES_WITH_ACTUALS}) JOIN ({COHORT_ROWS}) c USING (student_id, start_term)
"""

SUBGROUP_METRICS = f"""
SELECT dimension, category, students, retained_rate, mean_score, brier, auc
FROM ({_metrics_sql(_SUBGROUP_ROWS, "dimension, category")})
"""

OUTCOMES_BY_TIER = f"""
SELECT start_term, t.home_college, tier, count(*) AS students, count(*) FILTER (retained = 0) AS leavers,
       avg(retained) AS retained_rate, avg(t.score_1) AS mean_score,
       leavers / nullif(sum(leavers) OVER (PARTITION BY start_term, t.home_college), 0) AS leaver_share
FROM ({OVERRIDDEN_TIERS}) t JOIN ({SCORES_WITH_ACTUALS}) USING (student_id, start_term)
GROUP BY start_term, t.home_college, tier
"""


def _posted_outcomes_sql(as_of_date: str) -> str:
    term_summary_sql = f"""
    SELECT start_term, count(*) AS students, count(*) FILTER (in_cohort = 0) AS unmatched,
           count(*) FILTER (retained = 1) AS retained_count, avg((score_1 - retained) ** 2) AS brier,
           (SELECT count(DISTINCT student_id) FROM ({CREDIT_ROWS}) c WHERE c.term = if(
               start_term LIKE '%SP', left(start_term, 4) || 'FA', printf('%04dSP', left(start_term, 4)::INT + 1)
           )) AS posted
    FROM ({SCORES_WITH_ACTUALS}) JOIN (SELECT student_id, start_term, run_date FROM ({FIRST_SCORES}))
    USING (student_id, start_term)
    WHERE run_date <= {as_of_date} AND start_term SIMILAR TO '[0-9]{{4}}(SP|FA)' GROUP BY start_term
    """
    return f"""
    SELECT {as_of_date} AS as_of, start_term, if(posted > 0, 'posting', 'waiting') AS status, students,
           posted AS next_term_students, if(posted > 0, COLUMNS('unmatched|retained_count|brier'), NULL)
    FROM ({as_of_sql(term_summary_sql, as_of_date, with_degrees=True)})
    """


POSTED_OUTCOMES = " UNION ALL ".join(
    _posted_outcomes_sql(f"DATE '2023-{day}'") for day in ("02-03", "07-01", "10-01")
)

_SPRING_RUNS = (
    f"SELECT student_id, run_date FROM ({FIRST_SCORES}) WHERE start_term = '2023SP'"
)
_STUDENT_RUN_DATE = (
    f"(SELECT run_date FROM ({_SPRING_RUNS}) r WHERE r.student_id = student)"
)

INPUTS_ON_RUN_DATES = f"""
SELECT student_id, run_date, score_1 AS stored_score, s.retained, (ft IS NOT NULL)::INT AS rebuilt,
       gpa_at_start, first_reg, count_tests, ft, pell_eligible
FROM (SELECT * FROM ({SCORES_WITH_ACTUALS}) WHERE start_term = '2023SP') s
JOIN ({_SPRING_RUNS}) USING (student_id)
LEFT JOIN ({as_of_sql(SPRING_FEATURES, _STUDENT_RUN_DATE)}) USING (student_id, start_term)
"""
