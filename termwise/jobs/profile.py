"""Profile a season's data before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import LABEL
from termwise.models.preparation import ScaledPanel
from termwise.operators import profiling
from termwise.operators.correlation import correlation_matrix
from termwise.seasons import Season
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

COUNTED_COLUMNS = (LABEL, "ptest_exists", "home_college")
PREVIEW_ROWS = 5


def profile(sources: Sources, season: Season, workspace: Workspace) -> DataFrame:
    """Write profiling reports for the training data and return the sizes of the training and current datasets."""
    panel = ScaledPanel.build(sources, season)
    training_df = panel.training_rows()
    reports = workspace.write_reports(
        f"profile/{season.current_term}",
        {
            "sizes": _summarize_dataset_size("train", training_df).union(
                _summarize_dataset_size("current", panel.current_rows())
            ),
            "describe_numeric": profiling.describe(training_df),
            "means_by_outcome": profiling.means_by(training_df, LABEL),
            "null_profile": profiling.null_profile(training_df),
            "value_counts": profiling.value_counts(training_df, COUNTED_COLUMNS),
            "test_count_histogram": profiling.histogram(
                training_df, [], col("count_tests"), width=1
            ),
            "correlation_matrix": correlation_matrix(
                training_df, profiling.numeric_columns(training_df)
            ),
            "first_rows": training_df.orderBy(*KEY_COLUMNS).limit(PREVIEW_ROWS),
        },
    )
    return reports["sizes"]


def _summarize_dataset_size(dataset: str, df: DataFrame) -> DataFrame:
    return df.select(
        lit(dataset).alias("dataset"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        count_if(col(LABEL) == 1).alias("retained_count"),
        count_if(col("ptest_exists") == 1).alias("tested_count"),
        coalesce(F.sum(profiling.count_row_nulls(df)), lit(0)).alias("null_cells"),
    )
