"""Streaming job that maintains the cohort roster from versioned student records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_date, when

from termwise.features.cohort import (
    CREDIT_AREA,
    KEY_COLUMNS,
    build_cohort,
    is_credit_row,
)
from termwise.functions.codes import normalize_columns
from termwise.functions.terms import in_terms
from termwise.seasons import Season
from termwise.sources.schemas import DATE, INT, TEXT, build_schema
from termwise.sources.scratch import materialized
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace
from termwise.streaming.runner import Pace, run_aggregate_stream

ROSTER_SCHEMA = build_schema(
    student_id=TEXT, start_term=TEXT, term_order=INT, home_college=TEXT, loaded_on=DATE
)


def track_roster(
    sources: Sources, seasons: Sequence[Season], workspace: Workspace, options: Pace
) -> DataFrame:
    """Maintain and return the cohort roster for the seasons' terms, inserting, updating and deleting students.

    The state per student and term is the latest load timestamp, plus the min and max credit row of the latest
    load that had one. These are all min/max aggregates, so out-of-order and duplicate versions do not affect them.
    """
    loads_df = sources.stream("student_term_loads", options.files_per_batch)
    versions_df = normalize_columns(
        loads_df.filter(
            in_terms("term", [term for season in seasons for term in season.terms])
        )
    )
    version = struct(
        *versions_df.drop("student_id", "term", "loaded_at").columns
    ).alias("version")
    load_age = expr("TIMESTAMP_NTZ '1970-01-01' - loaded_at").alias("age")
    credit_area_df = versions_df.filter(
        col("instructional_area") == CREDIT_AREA
    ).withColumnRenamed("term", "start_term")
    state_df = credit_area_df.groupBy(*KEY_COLUMNS).agg(
        F.max("loaded_at").alias("loaded_at"),
        F.min(when(is_credit_row(), struct(load_age, version))).alias("lowest"),
        F.max(when(is_credit_row(), struct("loaded_at", version))).alias("highest"),
    )
    roster = workspace.table("cohort_roster", ROSTER_SCHEMA, KEY_COLUMNS)

    def apply_changes(batch_df: DataFrame) -> None:
        with materialized(batch_df) as changes_df:
            enrolled_df = changes_df.filter("highest.loaded_at = loaded_at")
            current_df = enrolled_df.selectExpr(
                *KEY_COLUMNS, "lowest.version", "highest.version AS other_version"
            )
            cohort_df = build_cohort(current_df, sources["student_degrees"], seasons)
            updates_df = changes_df.select(
                *KEY_COLUMNS, to_date("loaded_at").alias("loaded_on")
            ).join(cohort_df, list(KEY_COLUMNS), "left")
            roster.upsert(updates_df, deleted=col("enrolled").isNull())

    run_aggregate_stream(state_df, apply_changes, "cohort_roster", workspace, options)
    return roster.read()
