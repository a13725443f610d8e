"""Streaming aggregation of placement test results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from termwise.features.placement import best_score_aggregates, flag_placement_tests
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace
from termwise.streaming.runner import Pace, run_aggregate_stream


def track_best_scores(
    sources: Sources, workspace: Workspace, options: Pace
) -> DataFrame:
    """Maintain and return a table of each student's best scores, test count and first waiver."""
    tests_df = flag_placement_tests(
        sources.stream("student_tests", options.files_per_batch)
    )
    best_scores_df = tests_df.groupBy("student_id").agg(
        *best_score_aggregates(),
        count_if("qualifies").alias("count_tests"),
        expr("min(IF(waiver, term_taken_order, NULL)) AS first_waiver_order"),
    )
    table = workspace.table("best_test_scores", best_scores_df.schema, ["student_id"])
    run_aggregate_stream(
        best_scores_df, table.upsert, "best_test_scores", workspace, options
    )
    return table.read()
