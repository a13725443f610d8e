"""The output directory that jobs write their results to."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termwise.session import map_concurrently
from termwise.sources.commits import BatchLog, CommitLog, KeyedTable
from termwise.sources.published import PublishedScores
from termwise.sources.scratch import get_checkpoint_dir
from termwise.sources.snapshots import SnapshotArchive
from termwise.sources.storage import Location


class Workspace:
    """Snapshots, models, reports, quarantined rows and published scores, as of one run date.

    A rerun adds new versions without overwriting the old ones. ``folder`` defaults to a new directory
    under the session's checkpoint directory, and ``run_date`` defaults to today.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        run_date: date | None = None,
    ) -> None:
        self.spark = spark
        self.run_date = run_date or date.today()
        if folder is None:
            self.folder = (
                get_checkpoint_dir(spark) / f"termwise-workspace-{uuid.uuid4().hex}"
            )
        else:
            self.folder = Location(spark, str(folder))

    @property
    def published(self) -> PublishedScores:
        """The score tables published to advisers."""
        return PublishedScores(self.folder / "published")

    def snapshots(self, name: str) -> SnapshotArchive:
        """Return the named archive of dated snapshots."""
        return SnapshotArchive(self.folder / "snapshots" / name)

    def table(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        """Return the named keyed table."""
        return KeyedTable(self.folder / "tables" / name, schema, keys)

    def batches(self, name: str, schema: StructType) -> BatchLog:
        """Return the named batch log, to which a stream appends its micro-batches."""
        return BatchLog(self.folder / "tables" / name, schema)

    def on(self, run_date: date) -> Workspace:
        """Return a workspace with the same directory and a different run date."""
        return Workspace(self.spark, self.folder.path, run_date)

    def dated(self, category: str, name: str) -> Location:
        """Return the output location ``<category>/<name>/<run_date>``."""
        return self.folder / category / name / self.run_date.isoformat()

    def store(self, category: str, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table for this run date and read it back."""
        version = CommitLog(self.dated(category, name)).write(df, note={})
        return self.spark.read.schema(df.schema).parquet(version.path)

    def stored(self, category: str, name: str) -> DataFrame:
        """Read the latest committed version of a table for this run date."""
        version = CommitLog(self.dated(category, name)).latest()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been written to {self.dated(category, name).path}"
            )
        return self.spark.read.parquet(version.folder.path)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report for this run date and read it back."""
        return self.store("reports", name, df)

    def write_reports(
        self, topic: str, reports: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write several reports concurrently, as ``<topic>/<name>``, and read them back."""
        stored_dfs = map_concurrently(
            self.spark,
            lambda name: self.write_report(f"{topic}/{name}", reports[name]),
            reports,
        )
        return dict(zip(reports, stored_dfs, strict=True))

    def report(self, name: str) -> DataFrame:
        """Read a report written for this run date."""
        return self.stored("reports", name)

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Quarantine rows for manual correction at the source."""
        self.store("quarantine", name, df)

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined on this run date."""
        return self.stored("quarantine", name)
