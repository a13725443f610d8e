"""Run checkpointed streaming queries that can stop at any point and resume without data loss or duplicates."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from termwise.sources.scratch import materialized
from termwise.sources.workspace import Workspace

# Late records must never be dropped, so there is no watermark and state grows with the number of
# students. RocksDB keeps it on disk instead of in the executors' heaps.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of new files per micro-batch.
        every: Processing-time trigger interval for a long-running query, such as ``"5 minutes"``. By default
            the query processes the available files and stops, which suits a scheduled job.
    """

    files_per_batch: int = 1_000
    every: str | None = None


def run_aggregate_stream(
    aggregated_df: DataFrame,
    on_change: Callable[[DataFrame], None],
    name: str,
    workspace: Workspace,
    options: Pace,
) -> None:
    """Run a streaming aggregation until it terminates, calling ``on_change`` with each micro-batch's updated rows.

    Those rows are cumulative aggregates, not deltas, so upserting them again after a restart is idempotent.
    Offsets and state are checkpointed in the workspace under ``name``.
    """
    _run_query(
        aggregated_df, lambda batch_df, _: on_change(batch_df), name, workspace, options
    )


def run_deduplicated_stream(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    name: str,
    workspace: Workspace,
    options: Pace,
) -> None:
    """Run a stream until it terminates, emitting each distinct row once with the ID of its first micro-batch.

    After a restart, a batch may be replayed with the same ID and rows. ``dropDuplicates`` would shuffle all
    records for a hot student key to one task, so this aggregates instead: a row is new if the earliest and the
    latest batch containing it have the same timestamp.
    """
    grouped = df.withColumn("_seen", current_timestamp()).groupBy(*df.columns)
    deduplicated_df = (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that the state store is updated even if the sink skips the rows.
        with materialized(batch_df) as materialized_df:
            sink(materialized_df, batch_id)

    _run_query(deduplicated_df, process_batch, name, workspace, options)


def _run_query(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    name: str,
    workspace: Workspace,
    options: Pace,
) -> None:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = df.writeStream.outputMode("update").trigger(**trigger).foreachBatch(sink)
    with _state_store_defaults(workspace.spark):
        query = writer.start(
            checkpointLocation=(workspace.folder / "streams" / name).path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts and copies the session config."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONFIG[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
