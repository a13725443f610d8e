"""Helpers for reading corpus tables and materializing intermediate results while limiting disk usage."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from termwise.sources.scratch import materialize

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends, rather than at a later garbage collection.

    An explicit session setting is left unchanged.
    """
    with _CONF_LOCK:
        was_unset = spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        if was_unset:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    This truncates the lineage, so losing an executor never triggers recomputation of earlier steps.
    """
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes.

    Rows well above the expected cutoff are filtered out first. Otherwise every task would send ``max_rows``
    rows to a single task.
    """
    key_hash = xxhash64(*keys)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= 2 * max_rows / max(df.count(), 1))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
