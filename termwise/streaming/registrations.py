"""Streaming jobs over the add/drop log. Each blocks until its query terminates and returns its output table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from termwise.features.registration import (
    get_credit_registrations,
    get_first_registrations,
    compute_registration_offsets,
)
from termwise.functions.codes import normalize_columns
from termwise.functions.terms import in_terms
from termwise.jobs.publish import published_rows
from termwise.jobs.train import model_and_current_features
from termwise.models.preparation import model_columns
from termwise.operators.skew import lookup_join
from termwise.seasons import Season
from termwise.sources.schemas import DOUBLE, INT, TEXT, build_schema
from termwise.sources.scratch import materialize
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace
from termwise.streaming.runner import (
    Pace,
    run_aggregate_stream,
    run_deduplicated_stream,
)

QUEUE_SCHEMA = build_schema(student_id=TEXT, term=TEXT)
LIVE_SCORES_SCHEMA = build_schema(student_id=TEXT, first_reg=INT, score_1=DOUBLE)


def track_first_registrations(
    sources: Sources, workspace: Workspace, options: Pace
) -> DataFrame:
    """Maintain a table of each student's earliest registration offset per term."""
    first_offsets_df = _get_first_registration_offsets(sources, options)
    table = workspace.table(
        "first_registrations", first_offsets_df.schema, ["student_id", "term"]
    )
    run_aggregate_stream(
        first_offsets_df, table.upsert, "first_registrations", workspace, options
    )
    return table.read()


def queue_unscored_registrants(
    sources: Sources, terms: Sequence[str], workspace: Workspace, options: Pace
) -> DataFrame:
    """Enqueue each registrant in the given terms who has no published score, exactly once per term."""
    published_df = normalize_columns(
        published_rows(sources, workspace).filter(in_terms("term", terms))
    )
    published_keys_df = materialize(
        published_df.select(*QUEUE_SCHEMA.names, lit(1).alias("listed")).distinct()
    )
    stream_df, static_df = _read_credit_registrations(sources, options, terms)
    unscored_df = lookup_join(
        stream_df, published_keys_df, QUEUE_SCHEMA.names, stream_df.columns, static_df
    ).filter("listed IS NULL")
    queue = workspace.batches("unscored_registrants", QUEUE_SCHEMA)
    run_deduplicated_stream(
        unscored_df.select(*QUEUE_SCHEMA.names),
        queue.add,
        "unscored_registrants",
        workspace,
        options,
    )
    return queue.read()


def score_registrants(
    sources: Sources, season: Season, workspace: Workspace, options: Pace
) -> DataFrame:
    """Score the current term's students as they register, and rescore them if an earlier registration arrives late.

    The model's imputation and scaling parameters are fixed, so the final scores match those of a single batch run.
    """
    model, features_df = model_and_current_features(
        sources, season, workspace, model_columns(season)
    )
    name = f"live_scores/{season.current_term}"
    table = workspace.table(name, LIVE_SCORES_SCHEMA, ["student_id"])

    def rescore(offsets_df: DataFrame) -> None:
        table.upsert(
            model.score(offsets_df.join(features_df.drop("first_reg"), "student_id"))
        )

    run_aggregate_stream(
        _get_first_registration_offsets(sources, options, [season.current_term]),
        rescore,
        name,
        workspace,
        options,
    )
    return table.read()


def _get_first_registration_offsets(
    sources: Sources, options: Pace, terms: Sequence[str] | None = None
) -> DataFrame:
    stream_df, static_df = _read_credit_registrations(sources, options, terms)
    return get_first_registrations(
        compute_registration_offsets(
            stream_df, sources["class_sections"], typical_entries=static_df
        )
    )


def _read_credit_registrations(
    sources: Sources, options: Pace, terms: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Return the credit registrations as a stream, plus a static read of the existing rows for hot key detection."""
    stream_df = sources.stream("registrations", options.files_per_batch)
    return get_credit_registrations(stream_df, terms), get_credit_registrations(
        sources["registrations"], terms
    )
