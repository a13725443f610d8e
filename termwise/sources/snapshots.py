"""CSV snapshots of a model's training or scoring data, stored by run date."""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructField, StructType

from termwise.sources.commits import CommitLog
from termwise.sources.schemas import TEXT, SchemaMismatchError
from termwise.sources.scratch import create_literal_table
from termwise.sources.storage import Location

RUN_DATE = "run_date"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Standard CSV quoting, in which a doubled quote is the only escape.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Multiline CSV files are not splittable, so cap the number of records per file.
WRITE_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 500_000,
}


class IncompleteSnapshotError(RuntimeError):
    """Raised when a run date has an incomplete write and no committed snapshot."""


class _CsvLayout(NamedTuple):
    """A CSV file's layout. An explicit line separator preserves carriage returns inside values."""

    indexed: bool
    line_end: str


@dataclass(frozen=True)
class SnapshotArchive:
    """A directory of CSV snapshots with headers, each named by its run date as ``YYYY-MM-DD``.

    Strings round-trip unchanged. Null is an empty field and the empty string is ``""``. Single files
    written by external tools, such as ``scores_2023-02-03.csv``, are also read. An overwrite creates a
    new version that replaces the old one only on commit, so an interrupted write never loses a snapshot.
    """

    folder: Location

    def write(
        self,
        df: DataFrame,
        run_date: date,
        part: str | None = None,
        details: object = None,
    ) -> None:
        """Write a snapshot or an additional named part, overwriting only the same ``run_date`` and ``part``.

        ``details`` is a small amount of metadata, stored as JSON and replaced together with the data.
        """
        commit_dir = self._log.next_folder()
        df.write.options(**WRITE_OPTIONS).csv(
            (commit_dir / f"{RUN_DATE}={run_date.isoformat()}").path
        )
        self._log.seal(commit_dir, {"part": part, "details": details})

    def write_runs(self, df: DataFrame) -> None:
        """Write a snapshot for every ``run_date`` in ``df``, leaving other dates unchanged."""
        commit_dir = self._log.next_folder()
        df.write.options(**WRITE_OPTIONS).partitionBy(RUN_DATE).csv(commit_dir.path)
        self._log.seal(commit_dir, {"part": None, "details": None})

    def dates(self, until: date = date.max) -> list[date]:
        """Return the run dates on or before ``until`` that have a complete snapshot, oldest first."""
        return sorted(
            {run_date for run_date, _ in self._snapshots() if run_date <= until}
        )

    def details(self, run_date: date) -> Any:
        """Return the ``details`` metadata of the latest snapshot for ``run_date``."""
        for commit in self._log.newest_first():
            if run_date in dict(_list_dated_paths(commit.folder)):
                return commit.note["details"]
        raise FileNotFoundError(
            f"{self.folder.path} has no snapshot of {run_date} with details"
        )

    def read(
        self, schema: StructType, dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the snapshots for ``dates`` (default: all), adding a ``run_date`` column parsed from their paths.

        A leading unnamed index column is dropped. Any other header that differs from ``schema``
        raises :class:`SchemaMismatchError`, and a value of the wrong type fails the read. A requested
        date with only incomplete writes raises :class:`IncompleteSnapshotError`.
        """
        snapshots = self._snapshots()
        committed = {run_date for run_date, _ in snapshots}
        uncommitted = {
            run_date
            for attempt in self._log.unfinished()
            for run_date, _ in _list_dated_paths(attempt)
        }
        requested = committed | uncommitted if dates is None else set(dates)
        if failed := requested & (uncommitted - committed):
            raise IncompleteSnapshotError(
                f"the snapshot of {min(failed)} in {self.folder.path} was never finished"
            )
        paths_by_layout = defaultdict(list)
        for run_date, snapshot in snapshots:
            if run_date in requested and (file := snapshot.any_file()):
                paths_by_layout[_detect_layout(file, schema)].append(snapshot.path)
        if not paths_by_layout:
            return create_literal_table(
                self.folder.spark, [], f"{schema.toDDL()}, {RUN_DATE} date"
            )
        return reduce(
            DataFrame.union,
            [
                self._load(paths, schema, layout)
                for layout, paths in paths_by_layout.items()
            ],
        )

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.folder)

    def _snapshots(self) -> list[tuple[date, Location]]:
        """List externally written snapshots and the latest committed version of each run date and part."""
        latest = {}
        for commit in self._log.newest_first():
            for run_date, snapshot in _list_dated_paths(commit.folder):
                latest.setdefault((run_date, commit.note["part"]), (run_date, snapshot))
        return [*_list_dated_paths(self.folder), *latest.values()]

    def _load(
        self, paths: list[str], schema: StructType, layout: _CsvLayout
    ) -> DataFrame:
        file_schema = (
            StructType([StructField("_index", TEXT), *schema])
            if layout.indexed
            else schema
        )
        # By default "" is read as null. With a null marker that no file contains, only empty fields are null.
        reader = self.folder.spark.read.schema(file_schema).options(
            **CSV_DIALECT,
            multiLine=True,
            nullValue=uuid.uuid4().hex,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )
        run_date = regexp_extract("_metadata.file_path", f".*({DATE_PATTERN})", 1).cast(
            "date"
        )
        return reader.csv(paths, lineSep=layout.line_end).select(
            *schema.names, run_date.alias(RUN_DATE)
        )


def _list_dated_paths(directory: Location) -> list[tuple[date, Location]]:
    candidates = [
        (re.findall(DATE_PATTERN, child.name), child) for child in directory.children()
    ]
    return [
        (date.fromisoformat(matches[-1]), child)
        for matches, child in candidates
        if matches
    ]


def _detect_layout(file: Location, schema: StructType) -> _CsvLayout:
    line = file.first_line().removeprefix("\ufeff")
    header = next(csv.reader([line]))
    if header not in (schema.names, ["", *schema.names]):
        raise SchemaMismatchError(
            f"{file.path}: the header is {header}, expected {schema.names}"
        )
    return _CsvLayout(
        indexed=len(header) > len(schema),
        line_end="\r\n" if line.endswith("\r") else "\n",
    )
