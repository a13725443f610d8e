"""Scores published to advisers, partitioned by term."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from termwise.functions.codes import normalize_code
from termwise.functions.terms import is_well_formed
from termwise.sources.commits import CommitLog
from termwise.sources.schemas import SCHEMAS
from termwise.sources.scratch import create_literal_table
from termwise.sources.storage import Location

SCHEMA = SCHEMAS["published_scores"]
TERM_PARTITION_COLUMN = "term_key"
# Malformed term codes have unbounded cardinality, so they all share one partition.
MALFORMED = "malformed"
MALFORMED_PARTITION = f"{TERM_PARTITION_COLUMN}={MALFORMED}"


class PublishedScores:
    """A table of published scores, partitioned by term, with atomic appends and overwrites.

    Terms are passed as a small iterable of codes or a single-column DataFrame, and are normalized before matching.
    """

    def __init__(self, table_dir: Location) -> None:
        self._spark = table_dir.spark
        self._log = CommitLog(table_dir)

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if the table doesn't exist yet."""
        return next((commit.number for commit in self._log.newest_first()), 0)

    def was_replaced_by(self, run_id: str) -> bool:
        """Return whether :meth:`replace` has committed with this run ID."""
        return any(
            commit.note.get("run") == run_id for commit in self._log.newest_first()
        )

    def start_from(self, existing_df: DataFrame) -> None:
        """Seed the table with rows published elsewhere, unless it already has commits."""
        if self.version == 0:
            self.append(existing_df)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, leaving existing rows unchanged."""
        self._write(df, {"replaces": []})

    def replace(
        self, terms: Iterable[str] | DataFrame, df: DataFrame, run_id: str | None = None
    ) -> None:
        """Overwrite the given terms with ``df``, clearing any of them that have no rows in ``df``."""
        terms = self._codes(terms)
        partitions = _partition_names(terms)
        if MALFORMED_PARTITION in partitions:
            retained_df = self._read_folders([MALFORMED_PARTITION]).join(
                terms, normalize_code("term") == col("code"), "left_anti"
            )
            df = retained_df.unionByName(df, allowMissingColumns=True)
        self._write(df, {"replaces": partitions, "run": run_id})

    def read(self, terms: Iterable[str] | DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of the given terms (default: all). Later commits don't affect the result."""
        if terms is None:
            return self._read_folders(None)
        terms = self._codes(terms)
        partitions = _partition_names(terms)
        valid_df = self._read_folders(
            [name for name in partitions if name != MALFORMED_PARTITION]
        )
        if MALFORMED_PARTITION not in partitions:
            return valid_df
        malformed_df = self._read_folders([MALFORMED_PARTITION])
        return valid_df.union(
            malformed_df.join(terms, normalize_code("term") == col("code"), "left_semi")
        )

    def _read_folders(self, partitions: list[str] | None) -> DataFrame:
        live_dirs: list[Location] = []
        overwritten: set[str] = set()
        for commit in self._log.newest_first():
            live_dirs += [
                directory
                for directory in commit.folder.children()
                if directory.name not in overwritten
            ]
            overwritten.update(commit.note["replaces"])
        paths = [
            directory.path
            for directory in live_dirs
            if partitions is None or directory.name in partitions
        ]
        if not paths:
            return create_literal_table(self._spark, [], SCHEMA.toDDL())
        return self._spark.read.schema(SCHEMA).parquet(*paths)

    def _write(self, df: DataFrame, metadata: dict[str, object]) -> None:
        self._log.write(
            df.withColumn(TERM_PARTITION_COLUMN, _term_key(normalize_code("term"))),
            metadata,
            partition_by=[TERM_PARTITION_COLUMN],
        )

    def _codes(self, terms: Iterable[str] | DataFrame) -> DataFrame:
        if not isinstance(terms, DataFrame):
            terms = create_literal_table(
                self._spark, [(term,) for term in terms], "term string"
            )
        return terms.select(normalize_code(terms.columns[0]).alias("code")).distinct()


def _partition_names(codes_df: DataFrame) -> list[str]:
    """Return the terms' partition directory names: at most one per valid term, plus one for all malformed codes."""
    return [
        f"{TERM_PARTITION_COLUMN}={key}"
        for (key,) in codes_df.select(_term_key(col("code"))).distinct().collect()
    ]


def _term_key(term: Column) -> Column:
    return when(is_well_formed(term), term).otherwise(MALFORMED)
