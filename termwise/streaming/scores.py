"""Streaming jobs that track score history and compare scores with actual enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from termwise.features.cohort import KEY_COLUMNS, get_credit_rows
from termwise.functions.terms import next_main_term
from termwise.operators.skew import lookup_join
from termwise.operators.tiering import COLLEGE_TERM, filter_valid_scores
from termwise.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace
from termwise.streaming.runner import (
    Pace,
    run_aggregate_stream,
    run_deduplicated_stream,
)

TIER_GROUP_KEYS = (*COLLEGE_TERM, "tier")
MONITOR_SCHEMA = build_schema(
    start_term=TEXT,
    home_college=TEXT,
    tier=TEXT,
    students=LONG,
    expected=DOUBLE,
    returned=LONG,
)


def track_first_scores(
    sources: Sources, workspace: Workspace, options: Pace
) -> DataFrame:
    """Maintain and return a table of each student's first and latest score per term.

    Ties on run date resolve to the lowest score. Runs may arrive in any order.
    """
    scores_df = filter_valid_scores(
        sources.stream("score_snapshots", options.files_per_batch)
    )
    first_last_df = scores_df.groupBy(*KEY_COLUMNS).agg(
        expr("min(struct(run_date, score_1)) AS first"),
        expr("max(struct(run_date, -score_1 AS risk)) AS last"),
    )
    history_df = first_last_df.selectExpr(
        *KEY_COLUMNS,
        "first.run_date AS first_run",
        "first.score_1 AS first_score",
        "last.run_date AS last_run",
        "-last.risk AS last_score",
    )
    table = workspace.table("score_history", history_df.schema, KEY_COLUMNS)
    run_aggregate_stream(history_df, table.upsert, "score_history", workspace, options)
    return table.read()


def monitor_outcomes(
    sources: Sources, tiered_df: DataFrame, workspace: Workspace, options: Pace
) -> DataFrame:
    """Count per term, college and tier how many scored students have ``returned`` so far.

    ``expected`` is the sum of their scores. The tiers are frozen on the first run, because running
    counts would be inconsistent if students changed groups between restarts. State is kept only for monitored
    students, and each micro-batch adds its newly returned students to the previous batch's counts.
    """
    scored_df = tiered_df.select(
        "student_id",
        *TIER_GROUP_KEYS,
        "score_1",
        next_main_term(col("start_term")).alias("term"),
    )
    monitored_table = workspace.table(
        "monitored_students", scored_df.schema, KEY_COLUMNS
    )
    if monitored_table.is_new():
        monitored_table.upsert(scored_df)
    monitored_df = monitored_table.read()
    initial_aggs = (
        count("*").alias("students"),
        F.sum("score_1").alias("expected"),
        lit(0).cast("long").alias("returned"),
    )
    outcome_log = workspace.batches("outcome_monitor", MONITOR_SCHEMA)
    outcome_log.add(monitored_df.groupBy(*TIER_GROUP_KEYS).agg(*initial_aggs), batch=-1)

    def update_returned_counts(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.select(*TIER_GROUP_KEYS, lit(1).alias("returned"))
        grouped = (
            outcome_log.read_last()
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy(*TIER_GROUP_KEYS)
        )
        outcome_log.add(
            grouped.agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("students", "expected", "returned")
                ]
            ),
            batch_id,
        )

    credit_rows_df = get_credit_rows(
        sources.stream("student_terms", options.files_per_batch)
    )
    enrolments_df = credit_rows_df.select(
        "student_id", "term", xxhash64(*credit_rows_df.columns).alias("version")
    )
    joined_df = lookup_join(
        enrolments_df,
        monitored_df,
        ["student_id", "term"],
        ["version"],
        get_credit_rows(sources["student_terms"]),
    )
    returned_df = joined_df.filter("tier IS NOT NULL").select(
        "student_id", *TIER_GROUP_KEYS
    )
    run_deduplicated_stream(
        returned_df, update_returned_counts, "outcome_monitor", workspace, options
    )
    return outcome_log.read_last()
