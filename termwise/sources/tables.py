"""Batch and streaming readers for the source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from termwise.session import map_concurrently
from termwise.sources.schemas import SCHEMAS, check_schema
from termwise.sources.scratch import create_literal_table
from termwise.sources.storage import Location

# Nothing has been published before the first run, so this table may be absent.
OPTIONAL_TABLES = ("published_scores",)


class Sources:
    """The tables in one data directory, where ``<name>.parquet`` is a file or a directory of files.

    ``sources["registrations"]`` validates the stored schema on first access and reads the table with
    the declared schema. External tables, such as those in a catalog or a database, are passed
    in ``tables`` and validated the same way.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self._opened: dict[str, DataFrame] = {}
        for name, df in (tables or {}).items():
            check_schema(name, df.schema, SCHEMAS[name])
            self._opened[name] = df.select(*SCHEMAS[name].names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def check(self, names: Iterable[str]) -> None:
        """Load and validate several tables concurrently, raising on a missing column or a type mismatch."""
        map_concurrently(
            self.spark, self.__getitem__, sorted(set(names) - set(self._opened))
        )

    def student_terms_to_group(self) -> DataFrame:
        """Return ``student_terms`` for grouping by student and term. A view may partition it for that aggregation."""
        return self["student_terms"]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they land in its directory."""
        self.check([name])
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Never skip a new file because of an old modification time.
        reader = reader.option("maxFileAge", "36500d")
        location = self._location(name)
        # The file source requires a directory or a glob, so a single file is passed as a glob.
        return reader.parquet(
            location.path
            if location.is_folder()
            else (self.folder / f"{{{location.name}}}").path
        )

    def _location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        declared_schema = SCHEMAS[name]
        location = self._location(name)
        if name in OPTIONAL_TABLES and not location.exists():
            return create_literal_table(self.spark, [], declared_schema.toDDL())
        check_schema(
            name, self.spark.read.parquet(location.path).schema, declared_schema
        )
        return (
            self.spark.read.schema(declared_schema)
            .parquet(location.path)
            .select(*declared_schema.names)
        )
