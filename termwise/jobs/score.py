"""Score the current term, assign tiers and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, initcap, lit

from termwise.functions.codes import normalize_code
from termwise.jobs import publish
from termwise.jobs.snapshot import scored_schema, scored_snapshots, scoring_columns
from termwise.jobs.train import model_and_current_features
from termwise.models.preparation import model_columns
from termwise.models.scoring import RetentionModel
from termwise.operators.tiering import with_tier
from termwise.seasons import Season
from termwise.sources.scratch import materialize
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace


def score_and_tier(
    features_df: DataFrame, model: RetentionModel, season: Season, rescale: bool
) -> DataFrame:
    """Score and rank a batch, apply the season's tier policy and return the scored snapshot columns.

    Rows with ``gateway_bridge`` set to 1 are always assigned Tier 1.
    """
    tiered_df = with_tier(
        model.score(features_df, rescale), season.policy, override="gateway_bridge"
    )
    return tiered_df.select(*scored_schema(season).names)


def score_new_students(
    sources: Sources, season: Season, workspace: Workspace, against_cohort: bool = False
) -> DataFrame:
    """Score the current students who have no published row, append them and return that batch.

    Idempotent, so it can be rerun as late registrants arrive without dropping, changing or duplicating rows.

    By default the batch is scaled and ranked on its own, so even a small batch is spread across
    all tiers and a single student always falls in Tier 3. With ``against_cohort``, the batch
    is scaled with the model's saved statistics and ranked against the whole term instead.
    """
    workspace.published.start_from(sources["published_scores"])
    published_df = workspace.published.read([season.current_term])
    model, features_df = model_and_current_features(
        sources, season, workspace, scoring_columns(season)
    )
    if against_cohort:
        batch_df = publish.unpublished(
            score_and_tier(features_df, model, season, rescale=False), published_df
        )
    else:
        batch_df = score_and_tier(
            publish.unpublished(features_df, published_df), model, season, rescale=True
        )
    batch_df = materialize(batch_df)
    publish.append_batch(
        batch_df, scored_snapshots(workspace, season), workspace, season.current_term
    )
    _write_tier_report(workspace, season, ["hc", "tier"])
    return batch_df


def score_whole_term(
    sources: Sources,
    season: Season,
    workspace: Workspace,
    override: bool = True,
    with_college: bool = True,
) -> DataFrame:
    """Score every current student from scratch, overwrite the term's published rows and return the scores.

    Args:
        sources: The student record tables.
        season: The term and its tier policy.
        workspace: The workspace to load the model from and write results to.
        override: Whether bridge and new gateway students get Tier 1 regardless of score.
        with_college: Whether the published rows include the home college.
    """
    workspace.published.start_from(sources["published_scores"])
    columns = scoring_columns(season) if override else model_columns(season)
    model, features_df = model_and_current_features(sources, season, workspace, columns)
    if not override:
        features_df = features_df.withColumn("gateway_bridge", lit(None).cast("int"))
    tiered_df = materialize(
        score_and_tier(
            features_df, model, season, rescale=not season.scale_with_current_term
        )
    )
    scored_snapshots(workspace, season).write(tiered_df, workspace.run_date)
    publish.replace_terms(
        tiered_df, [season.current_term], workspace, season.current_term, with_college
    )
    _write_tier_report(workspace, season, ["hc", "tier"] if with_college else ["tier"])
    return tiered_df


def _write_tier_report(
    workspace: Workspace, season: Season, group_columns: list[str]
) -> None:
    """Write the term's distinct published student count per tier, after normalizing college and tier values."""
    normalized_columns = {
        "hc": normalize_code("hc"),
        "tier": initcap(normalize_code("tier")),
    }
    published_df = workspace.published.read([season.current_term]).withColumns(
        normalized_columns
    )
    counts_df = published_df.groupBy(*group_columns).agg(
        count_distinct("student_id").alias("students")
    )
    workspace.write_report(f"tier_counts/{season.current_term}", counts_df)
