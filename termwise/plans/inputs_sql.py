"""DuckDB SQL equivalents of the model input queries."""

from termwise.plans.features_sql import FALL_FEATURES, SPRING_FEATURES, with_z_scores

_TESTS = ("aleks", "sat_english", "sat_math", "act_composite", "cccrtw")
_CONTINUOUS_COLUMNS = (
    "gpa_at_start",
    "count_tests",
    "first_reg",
    "age",
    "max_placement_score",
)
_INPUTS_AFTER_GPA = """
new_student ptest_exists count_tests test_waiver hc_da hc_kk hc_mx hc_oh hc_tr hc_wr hc_other first_reg
gender_male gender_unknown age eth_black eth_asian eth_white eth_other star_status deg_cert deg_terminal ft
ever_early_college athletic_indicator pell_eligible max_placement_score
""".split()

SCALED_SPRING_FEATURES = with_z_scores(SPRING_FEATURES)

SCALED_FALL_FEATURES = with_z_scores(
    FALL_FEATURES, "PARTITION BY start_term = '2022FA'"
)

TRAINING_SNAPSHOT = (
    f"SELECT * FROM ({SCALED_SPRING_FEATURES}) WHERE start_term <> '2023SP'"
)


def _training_stat_sql(statistic: str, name: str) -> str:
    return (
        f"{statistic}({name}) FILTER (start_term NOT IN ('2022FA', '2023SP')) OVER ()"
    )


def _impute_sql(gpa_column: str) -> str:
    columns = (gpa_column, *_INPUTS_AFTER_GPA)
    return ", ".join(
        f"coalesce({name}, {_training_stat_sql('avg', name)}, 0)::DOUBLE AS {name}"
        for name in columns
    )


def _standardise_sql(name: str) -> str:
    z_score = f"({name} - {_training_stat_sql('avg', name)}) / {_training_stat_sql('stddev_pop', name)}"
    return f"if({_training_stat_sql('min', name)} < {_training_stat_sql('max', name)}, {z_score}, 0) AS {name}"


def _best_z_score_sql(fit_condition: str) -> str:
    window = f"FILTER ({fit_condition}) OVER ()"
    z_scores = [
        f"({t} - avg({t}) {window}) / coalesce(nullif(stddev_pop({t}) {window}, 0), 1)"
        for t in _TESTS
    ]
    return f"greatest({', '.join(z_scores)})"


PREPARED_SPRING_INPUTS = f"""
SELECT * REPLACE ({", ".join(map(_standardise_sql, _CONTINUOUS_COLUMNS))})
FROM (SELECT student_id, start_term, retained, {_impute_sql("gpa_at_start")} FROM ({SCALED_SPRING_FEATURES}))
"""

PREPARED_FALL_INPUTS = f"""
WITH features AS MATERIALIZED ({SCALED_FALL_FEATURES}),
colleges AS (
    SELECT home_college, count(*) AS students, row_number() OVER (ORDER BY home_college) - 1 AS place
    FROM features WHERE start_term <> '2022FA' AND home_college IS NOT NULL GROUP BY home_college
),
filled AS (
    SELECT student_id, start_term, retained, {_impute_sql("gpa_cumulative")},
           coalesce(home_college, (SELECT first(home_college ORDER BY students DESC, home_college) FROM colleges))
               AS home_college
    FROM features
)
SELECT filled.*, coalesce(place, (SELECT count(*) FROM colleges))::INT AS college_index
FROM filled LEFT JOIN colleges USING (home_college)
"""

FROZEN_AND_REFIT_SCORES = f"""
SELECT student_id, frozen_score, refit_score
FROM (
    SELECT student_id, start_term, {_best_z_score_sql("start_term <> '2023SP'")} AS frozen_score,
           {_best_z_score_sql("start_term = '2023SP'")} AS refit_score
    FROM ({SPRING_FEATURES})
)
WHERE start_term = '2023SP'
"""
