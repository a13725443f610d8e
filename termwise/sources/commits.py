"""Parquet tables with atomic commits.

Overwriting Parquet in place can lose rows or expose partial writes when a job fails. Here each commit
goes to a new numbered directory and becomes visible only once its metadata file exists, so an
interrupted write leaves the table unchanged. Files are never deleted. Each table assumes a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from termwise.sources.scratch import create_literal_table
from termwise.sources.storage import Location

COMMIT = "commit"
METADATA_FILE = "_commit.json"
DELETED = "_deleted"


@dataclass(frozen=True)
class Commit:
    """A completed commit with its sequence number, data directory and writer-supplied metadata."""

    number: int
    folder: Location
    note: Mapping[str, Any]


@dataclass(frozen=True)
class CommitLog:
    """A table's commit history, stored as numbered directories."""

    folder: Location

    def newest_first(self) -> Iterator[Commit]:
        """Yield completed commits, newest first, skipping directories left by interrupted writes."""
        for number, commit_dir in sorted(self._attempts().items(), reverse=True):
            metadata_file = commit_dir / METADATA_FILE
            if metadata_file.exists():
                yield Commit(number, commit_dir, json.loads(metadata_file.first_line()))

    def latest(self) -> Commit | None:
        """Return the latest completed commit, or ``None`` if there is none."""
        return next(self.newest_first(), None)

    def unfinished(self) -> list[Location]:
        """Return the directories of failed or in-progress writes."""
        return [
            commit_dir
            for commit_dir in self._attempts().values()
            if not (commit_dir / METADATA_FILE).exists()
        ]

    def next_folder(self) -> Location:
        """Return an unused directory for the next commit."""
        return self.folder / f"{COMMIT}={max(self._attempts(), default=0) + 1}"

    def seal(self, commit_dir: Location, note: Mapping[str, Any]) -> None:
        """Commit the data in ``commit_dir`` by writing ``note`` to its metadata file."""
        (commit_dir / METADATA_FILE).create(json.dumps(note))

    def write(
        self, df: DataFrame, note: Mapping[str, Any], partition_by: Sequence[str] = ()
    ) -> Location:
        """Write ``df`` as the next commit and return its directory."""
        commit_dir = self.next_folder()
        df.write.parquet(commit_dir.path, partitionBy=list(partition_by) or None)
        self.seal(commit_dir, note)
        return commit_dir

    def _attempts(self) -> dict[int, Location]:
        commit_dirs = [
            child
            for child in self.folder.children()
            if child.name.startswith(f"{COMMIT}=")
        ]
        return {
            int(commit_dir.name.partition("=")[2]): commit_dir
            for commit_dir in commit_dirs
        }


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row per key, so upserts are idempotent. Once ``compact_after``
    commits have accumulated, they are compacted into one to keep reads cheap.
    """

    def __init__(
        self,
        table_dir: Location,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        self._log = CommitLog(table_dir)
        self._schema = schema
        self._keys = list(keys)
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, deleted: Column | bool = False) -> None:
        """Upsert ``df``, which must have at most one row per key. Delete keys where ``deleted`` is true."""
        self._log.write(
            df.select(*self._schema.names, lit(deleted).alias(DELETED)),
            {"whole_table": False},
        )
        if len(self._live_commits()) >= self._compact_after:
            self._log.write(self.read(), {"whole_table": True})

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._log.latest() is None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later upserts don't affect the result."""
        spark = self._log.folder.spark
        commits = self._live_commits()
        if not commits:
            return create_literal_table(spark, [], self._schema.toDDL())
        reader = spark.read.schema(f"{self._schema.toDDL()}, {DELETED} boolean")
        df = reader.option("basePath", self._log.folder.path).parquet(
            *[commit.folder.path for commit in commits]
        )
        if len(commits) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self._keys).orderBy(desc(COMMIT))
            )
            df = df.withColumn("_age", row_number).filter("_age = 1")
        return df.filter(f"{DELETED} IS NOT TRUE").select(*self._schema.names)

    def _live_commits(self) -> list[Commit]:
        commits = []
        for commit in self._log.newest_first():
            commits.append(commit)
            if commit.note["whole_table"]:
                break
        return commits


class BatchLog:
    """An idempotent log of one stream's micro-batch output. Committed batches are skipped on replay."""

    def __init__(self, table_dir: Location, schema: StructType) -> None:
        self._log = CommitLog(table_dir)
        self._schema = schema

    def add(self, df: DataFrame, batch: int) -> None:
        """Append a micro-batch unless it is already committed. Existing rows are not read."""
        latest = self._log.latest()
        if latest is None or latest.note["batch"] < batch:
            self._log.write(df.select(*self._schema.names), {"batch": batch})

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._log.newest_first())

    def read_last(self) -> DataFrame:
        """Read only the latest committed batch."""
        return self._read(islice(self._log.newest_first(), 1))

    def _read(self, commits: Iterable[Commit]) -> DataFrame:
        reader = self._log.folder.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[commit.folder.path for commit in commits])
