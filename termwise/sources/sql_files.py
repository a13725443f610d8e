"""Helpers for running parameterized queries from analyst-maintained SQL files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from importlib.resources.abc import Traversable
from string import Formatter

from pyspark.sql import DataFrame

from termwise.sources.tables import Sources

TERM_SLOTS = 4


def build_term_parameters(
    terms: Sequence[str], slots: int = TERM_SLOTS
) -> dict[str, str]:
    """Build the term parameters (``term1`` to ``term4`` by default), padding unused slots with empty strings."""
    if len(terms) > slots:
        raise ValueError(f"{len(terms)} terms do not fit into {slots} slots")
    padded = [*terms, *[""] * (slots - len(terms))]
    return {f"term{slot}": term for slot, term in enumerate(padded, start=1)}


def run_sql_file(
    sources: Sources, file: Traversable, parameters: Mapping[str, object]
) -> DataFrame:
    """Run a Spark SQL file that references source tables as ``{table}`` and parameters as ``:name``.

    Parameters are bound rather than interpolated, which prevents SQL injection.
    """
    query = file.read_text(encoding="utf-8")
    tables = {name: sources[name] for _, name, _, _ in Formatter().parse(query) if name}
    return sources.spark.sql(query, args=dict(parameters), **tables)
