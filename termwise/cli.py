"""The command line: one subcommand for each routine of a term, and one for the ready-made queries."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from termwise.features.validation import validate_sources
from termwise.functions.tiers import TierPolicy
from termwise.jobs import publish, rescore, score, snapshot
from termwise.jobs.cycle import TermCycle
from termwise.jobs.profile import profile
from termwise.jobs.train import Search, train
from termwise.models.preparation import ScaledPanel
from termwise.plans import (
    evaluation,
    features,
    inputs,
    modelling,
    profiles,
    publishing,
    records,
    streams,
    tiers,
)
from termwise.seasons import SEASONS, Season
from termwise.session import build_session
from termwise.sources.database import Database, extract_records
from termwise.sources.sql_files import run_sql_file, build_term_parameters
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace
from termwise.streaming.runner import Pace

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand and show or save its result."""
    options = _build_parser().parse_args(arguments)
    spark = build_session(options.master)
    result = options.run(
        Sources(spark, options.data),
        Workspace(spark, options.workspace, options.run_date),
        options,
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of ``termwise.plans`` that takes ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in (
            records,
            features,
            profiles,
            inputs,
            modelling,
            tiers,
            publishing,
            evaluation,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _extract(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Copy the source tables from a database into a new data folder and check them."""
    extract_records(_build_database(sources, options), sources.folder)
    return _validate(sources, workspace, options)


def _validate(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Check the source tables and count their problem rows."""
    return workspace.write_report("source_validation", validate_sources(sources))


def _profile(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Write the profiles of the training rows."""
    return profile(sources, _build_season(options), workspace)


def _train(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Snapshot the training rows, choose and tune a classifier, and save it."""
    season = _build_season(options)
    if options.snapshot_date is None:
        snapshot.write_training_snapshot(
            ScaledPanel.build(sources, season, quarantine=workspace), workspace
        )
    train(workspace, season, _build_search(options), options.snapshot_date)
    return workspace.report(f"training/{season.current_term}/holdout_metrics")


def _score(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Score the current term's unpublished students, tier them and publish."""
    if options.replace:
        scored = score.score_whole_term(sources, _build_season(options), workspace)
    else:
        scored = score.score_new_students(
            sources, _build_season(options), workspace, options.against_cohort
        )
    return (
        scored.groupBy("home_college", "tier").count().orderBy("home_college", "tier")
    )


def _export(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Replace a table in the reporting database with the current term's published rows."""
    rows = workspace.published.read([_build_season(options).current_term])
    if rows.isEmpty():
        raise SystemExit(
            f"nothing is published for that term, so {options.table} was left as it is"
        )
    publish.replace_database_table(
        rows, _build_database(sources, options), options.table, workspace
    )
    return rows.groupBy("tier").count().orderBy("tier")


def _top_up(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Tier the stored scores that a table in the reporting database lacks, and add them there."""
    rows = publishing.top_up_database(
        sources,
        _build_season(options),
        _build_database(sources, options),
        options.table,
        workspace,
    )
    return rows.groupBy("tier").count().orderBy("tier")


def _evaluate(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """After the term, judge the scores in the workspace's snapshots against actual outcomes."""
    return rescore.evaluate_snapshots(
        sources, _build_season(options), workspace, options.usual_rate
    )


def _cycle(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Run a whole term from raw tables to published tiers. Repeat the command to resume after a stop."""
    return TermCycle(
        sources,
        _build_season(options),
        workspace,
        _build_search(options) if options.search else None,
    ).run()


def _sql(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Run a Spark SQL file that names tables as {table} and up to four terms as :term1 to :term4."""
    return run_sql_file(sources, options.file, build_term_parameters(options.terms))


def _query(sources: Sources, workspace: Workspace, options: Options) -> DataFrame:
    """Run one of the ready-made queries or streams."""
    query = get_builtin_queries()[options.name]
    offered = {
        "workspace": workspace,
        "pace": Pace(options.files_per_batch, options.every),
    }
    accepted = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(query).parameters
    }
    return query(sources.spark, options.data, **accepted)


def _build_season(options: Options) -> Season:
    preset = next(season for season in SEASONS if season.name == options.season)
    policy = (
        TierPolicy.from_json(options.policy.read_text(encoding="utf-8"))
        if options.policy
        else preset.policy
    )
    season = replace(
        preset.with_terms(options.training_terms, options.current_term), policy=policy
    )
    return season.without_hindsight() if options.no_hindsight else season


def _build_database(sources: Sources, options: Options) -> Database:
    properties = (
        json.loads(options.properties.read_text(encoding="utf-8"))
        if options.properties
        else {}
    )
    return Database(sources.spark, options.url, properties, options.connections)


def _build_search(options: Options) -> Search:
    return Search(
        options.train_share,
        options.leaderboard_folds,
        options.tuning_folds,
        options.draws,
        options.seed,
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder with the source tables")
    common.add_argument(
        "--workspace",
        required=True,
        help="folder for snapshots, models, reports and published scores",
    )
    common.add_argument(
        "--run-date", type=date.fromisoformat, help="YYYY-MM-DD; today by default"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--output",
        help="save the result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--show", type=int, default=50, help="number of result rows to show"
    )

    season = argparse.ArgumentParser(add_help=False)
    season.add_argument(
        "--season", required=True, choices=[preset.name for preset in SEASONS]
    )
    season.add_argument(
        "--training-terms",
        nargs="+",
        metavar="TERM",
        help="finished terms, such as 2021SP 2022SP",
    )
    season.add_argument("--current-term", metavar="TERM", help="the term to score")
    season.add_argument(
        "--policy", type=Path, help="JSON file with each college's tier cutoffs"
    )
    season.add_argument(
        "--no-hindsight", action="store_true", help="use only what each term's eve knew"
    )

    search = argparse.ArgumentParser(add_help=False)
    defaults = Search()
    search.add_argument("--train-share", type=float, default=defaults.train_share)
    search.add_argument(
        "--leaderboard-folds", type=int, default=defaults.leaderboard_folds
    )
    search.add_argument("--tuning-folds", type=int, default=defaults.tuning_folds)
    search.add_argument(
        "--draws", type=int, default=defaults.draws, help="random settings to try"
    )
    search.add_argument("--seed", type=int, default=defaults.seed)

    database = argparse.ArgumentParser(add_help=False)
    database.add_argument("--url", required=True, help="JDBC URL")
    database.add_argument(
        "--properties",
        type=Path,
        help="JSON file with JDBC properties, such as the login",
    )
    database.add_argument("--connections", type=int, default=Database.connections)

    parser = argparse.ArgumentParser(
        prog="termwise", description="Score students' risk of leaving and assign tiers."
    )
    subcommands = parser.add_subparsers(required=True, dest="command")

    def add(
        run: Callable[..., DataFrame], *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        command = subcommands.add_parser(
            name, parents=[common, *groups], help=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    add(_extract, database)
    add(_validate)
    add(_profile, season)
    add(_train, season, search).add_argument(
        "--snapshot-date",
        type=date.fromisoformat,
        help="train from this earlier snapshot instead of taking one",
    )
    scope = add(_score, season).add_mutually_exclusive_group()
    scope.add_argument(
        "--replace",
        action="store_true",
        help="score everyone and replace the term's table",
    )
    scope.add_argument(
        "--against-cohort",
        action="store_true",
        help="rank new students among the whole term",
    )
    add(_export, season, database).add_argument(
        "--table", required=True, help="the table to replace"
    )
    add(_top_up, season, database).add_argument(
        "--table", required=True, help="the table to add to"
    )
    add(_evaluate, season).add_argument(
        "--usual-rate",
        type=float,
        help="the forecast to beat; by default the training snapshot's return rate",
    )
    add(_cycle, season, search).add_argument(
        "--search", action="store_true", help="compare and tune classifiers"
    )
    sql = add(_sql)
    sql.add_argument("file", type=Path)
    sql.add_argument("--terms", nargs="+", default=[], metavar="TERM")
    query = add(_query)
    query.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--every",
        help="keep a stream running and look for files this often, such as '5 minutes'",
    )
    query.add_argument("--files-per-batch", type=int, default=Pace().files_per_batch)
    return parser
