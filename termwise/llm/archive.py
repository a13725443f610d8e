"""A content-addressed archive of WARC records.

The archive folder contains two Parquet tables. ``payloads`` stores each distinct payload once, keyed by its
SHA-256. ``heads`` stores every record's exact header bytes and its payload's content address. Joining them
reconstructs the original records byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from termwise.llm.tables import releasing_shuffles
from termwise.llm.warc import content_address
from termwise.operators.skew import lookup_join
from termwise.sources.storage import Location


@dataclass(frozen=True)
class Archive:
    """A WARC record archive in a folder, which need not exist yet. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def add(self, records_df: DataFrame) -> None:
        """Append rows of ``record_id``, ``head`` and ``payload``; other columns are ignored.

        Only new payloads are written, and they are written first, so an interrupted job never leaves a
        header without its payload. Null payloads are treated as empty. Duplicate records are preserved.
        """
        payload = coalesce("payload", lit(b""))
        address = content_address(payload).alias("address")
        hashed_df = records_df.select(
            "record_id", "head", address, payload.alias("payload")
        )
        # Map-side deduplication means each task shuffles one copy of a payload, however frequent it is.
        unique_payloads_df = hashed_df.select("address", "payload").dropDuplicates(
            ["address"]
        )
        with releasing_shuffles(self.spark):
            self._append(
                "payloads",
                unique_payloads_df.join(
                    self.payloads().select("address"), "address", "left_anti"
                ),
            )
            self._append("heads", hashed_df.drop("payload"))

    def heads(self) -> DataFrame:
        """Return ``record_id``, ``head`` and the payload's ``address`` without reading any payloads."""
        return self._read("heads", "record_id string, head binary, address binary")

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``."""
        return self._read("payloads", "address binary, payload binary")

    def records(self, headers_df: DataFrame | None = None) -> DataFrame:
        """Reconstruct all records, or only those in ``headers_df`` if given.

        Each payload's hash is verified on read. A missing or corrupt payload fails the job.
        """
        verified_df = self.payloads().filter(
            content_address(col("payload")) == col("address")
        )
        joined_df = lookup_join(
            self.heads() if headers_df is None else headers_df,
            verified_df,
            ["address"],
            ["head"],
        )
        integrity_error = raise_error(
            concat(lit("missing or damaged payload "), F.hex("address"))
        )
        return joined_df.select(
            "record_id", "head", coalesce("payload", integrity_error).alias("payload")
        )

    def _append(self, table_name: str, df: DataFrame) -> None:
        df.write.parquet(
            (Location(self.spark, self.folder) / table_name).path,
            mode="append",
            compression="zstd",
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        location = Location(self.spark, self.folder) / table_name
        return self.spark.read.schema(schema).parquet(
            *([location.path] if location.exists() else [])
        )
