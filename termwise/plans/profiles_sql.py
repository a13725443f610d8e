"""DuckDB SQL equivalents of the data profiling queries."""

from termwise.plans.features_sql import SPRING_FEATURES
from termwise.plans.inputs_sql import (
    SCALED_FALL_FEATURES,
    SCALED_SPRING_FEATURES,
    TRAINING_SNAPSHOT,
)


def _unpivot_sql(query: str, columns: str, data_type: str) -> str:
    """Unpivot the selected columns to long format, with ``student``, ``term`` and ``outcome`` as ID columns."""
    return f"""
    SELECT * FROM (
        SELECT student_id AS student, start_term AS term, retained AS outcome, COLUMNS({columns})::{data_type} FROM ({query})
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (student, term, outcome))))
    """


def _dataset_sizes_sql(query: str) -> str:
    return f"""
    SELECT if(term IN ('2022FA', '2023SP'), 'current', 'train') AS dataset,
           count(*) FILTER (column_name = 'student_id') AS row_count,
           count(DISTINCT column_name)::INT AS column_count,
           count(*) FILTER (column_name = 'retained' AND cell = '1') AS retained_count,
           count(*) FILTER (column_name = 'ptest_exists' AND cell = '1') AS tested_count,
           count(*) - count(cell) AS null_cells
    FROM ({_unpivot_sql(query, "*", "VARCHAR")}) GROUP BY ALL
    """


NUMERIC_TRAINING_CELLS = _unpivot_sql(
    TRAINING_SNAPSHOT, "* EXCLUDE (student_id, start_term, home_college)", "DOUBLE"
)

TRAINING_CELLS = _unpivot_sql(TRAINING_SNAPSHOT, "*", "VARCHAR")

SPRING_DATASET_SIZES = _dataset_sizes_sql(SCALED_SPRING_FEATURES)

FALL_DATASET_SIZES = _dataset_sizes_sql(SCALED_FALL_FEATURES)

NUMERIC_SUMMARY = f"""
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean, stddev_samp(cell) AS std, min(cell) AS minimum,
       quantile_cont(cell, 0.25) AS q25, quantile_cont(cell, 0.5) AS q50, quantile_cont(cell, 0.75) AS q75,
       max(cell) AS maximum
FROM ({NUMERIC_TRAINING_CELLS}) GROUP BY ALL
"""

MEANS_BY_OUTCOME = f"""
SELECT outcome AS retained, column_name, count(cell) AS value_count, avg(cell) AS mean
FROM ({NUMERIC_TRAINING_CELLS}) WHERE column_name <> 'retained' GROUP BY ALL
"""

NULL_PROFILE = f"""
SELECT column_name, count(*) - count(cell) AS null_count, 1 - count(cell) / count(*) AS null_rate
FROM ({TRAINING_CELLS}) GROUP BY ALL
"""

VALUE_COUNTS = f"""
SELECT column_name, cell AS category, count(*) AS students
FROM ({TRAINING_CELLS}) WHERE column_name IN ('retained', 'ptest_exists', 'home_college') GROUP BY ALL
"""

PLACEMENT_COUNT_HISTOGRAM = f"""
WITH counts AS MATERIALIZED (SELECT count_tests FROM ({TRAINING_SNAPSHOT})),
bins AS (
    SELECT min(count_tests) AS lowest, greatest(max(count_tests) - min(count_tests), 1) AS last_bin,
           unnest(generate_series(1, greatest(max(count_tests) - min(count_tests), 1))) AS bin
    FROM counts HAVING count(*) > 0
)
SELECT bin::INT AS bin, lowest + bin - 1 AS lo, lowest + bin AS hi,
       (SELECT count(*) FROM counts
        WHERE count_tests = lowest + bin - 1 OR count_tests = lowest + bin AND bin = last_bin) AS students
FROM bins
"""

CORRELATION_MATRIX = f"""
WITH cells AS MATERIALIZED ({NUMERIC_TRAINING_CELLS})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.cell + b.cell) AS pair_count,
       CASE WHEN min(a.cell + 0 * b.cell) < max(a.cell + 0 * b.cell)
             AND min(b.cell + 0 * a.cell) < max(b.cell + 0 * a.cell) THEN corr(a.cell, b.cell) END AS correlation
FROM cells a JOIN cells b USING (student, term) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
SELECT column_name,
       avg(cell) FILTER (term <> '2023SP') AS train_mean, avg(cell) FILTER (term = '2023SP') AS current_mean,
       avg((cell IS NULL)::INT) FILTER (term <> '2023SP') AS train_null_rate,
       avg((cell IS NULL)::INT) FILTER (term = '2023SP') AS current_null_rate,
       (current_mean - train_mean) / nullif(stddev_pop(cell) FILTER (term <> '2023SP'), 0) AS shift
FROM ({_unpivot_sql(SPRING_FEATURES, "* EXCLUDE (student_id, start_term, home_college, retained)", "DOUBLE")})
GROUP BY column_name
"""

FEATURE_ROLES = f"""
WITH counted AS (
    SELECT column_name, count(DISTINCT cell) AS found,
           regexp_matches(column_name, '^(aleks|sat_english|sat_math|act_composite|cccrtw)') AS is_test,
           is_test OR column_name IN ('gpa_at_start', 'max_placement_score') AS is_double
    FROM ({TRAINING_CELLS}) GROUP BY column_name
)
SELECT column_name, if(is_double, NULL, found) AS distinct_values,
       CASE WHEN column_name = 'retained' THEN 'target'
            WHEN is_test OR column_name IN ('student_id', 'start_term', 'home_college', 'gateway_bridge') THEN 'ignored'
            WHEN is_double OR column_name = 'count_tests' OR found > 20 THEN 'numeric'
            ELSE 'categorical' END AS role
FROM counted
"""
