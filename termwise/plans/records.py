"""Validation, querying and archiving of the raw source records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termwise.features.cohort import count_conflicts, conflicting_rows
from termwise.features.validation import validate_sources
from termwise.sources.scratch import materialize
from termwise.sources.snapshots import RUN_DATE
from termwise.sources.sql_files import run_sql_file, build_term_parameters
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

HEADCOUNT_FILE = files(__package__) / "students_per_college.sql"
HEADCOUNT_RUNS = {
    "training": ("2023sp", "2022sp", "2021sp", "2020sp"),
    "production": ("2022fa", "", "", ""),
}


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each source table that would affect joins or features."""
    return validate_sources(Sources(spark, data_dir))


def conflicting_student_terms(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return the student-terms with conflicting credit rows and quarantine those rows unchanged."""
    student_terms_df = Sources(spark, data_dir)["student_terms"]
    conflicts_df = materialize(count_conflicts(student_terms_df))
    (workspace or Workspace(spark)).quarantine(
        "conflicting_rows", conflicting_rows(student_terms_df, conflicts_df)
    )
    return conflicts_df


def sql_file_params(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Mapping[str, Sequence[str]] = HEADCOUNT_RUNS,
) -> DataFrame:
    """Count credit students per term and college by running a parameterised SQL file once per set of terms."""
    sources = Sources(spark, data_dir)
    result_dfs = [
        run_sql_file(sources, HEADCOUNT_FILE, build_term_parameters(terms)).select(
            lit(name).alias("run_name"), "*"
        )
        for name, terms in runs.items()
    ]
    return reduce(DataFrame.union, result_dfs)


def snapshot_round_trip(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Archive the stored scores as one CSV snapshot per run and read the archive back."""
    scores_df = Sources(spark, data_dir)["score_snapshots"]
    archive = (workspace or Workspace(spark)).snapshots("score_runs")
    archive.write_runs(scores_df)
    return archive.read(scores_df.drop(RUN_DATE).schema).select(*scores_df.columns)
