"""Intermediate tables, materialized to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwise.sources.storage import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SCRATCH_PREFIX = "termwise-scratch"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share one file system."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster without one is refused,
    because no folder on a single machine would be visible to all executors.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termwise-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so iterative Spark ML algorithms can truncate their lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back to truncate their lineage.

    Unlike a cache, the table survives executor loss. Unlike an RDD checkpoint, it is compressed,
    supports column pruning and gives the planner accurate size statistics.
    """
    return _materialise_to_parquet(
        rows, get_checkpoint_dir(rows.sparkSession).temporary_child(SCRATCH_PREFIX)
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so micro-batches don't accumulate them."""
    with get_checkpoint_dir(rows.sparkSession).passing_child(
        SCRATCH_PREFIX
    ) as scratch_dir:
        yield _materialise_to_parquet(rows, scratch_dir)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted values, inlined in the plan. ``schema_ddl`` is a DDL column list."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _materialise_to_parquet(rows: DataFrame, scratch_dir: Location) -> DataFrame:
    table_dir = scratch_dir / "rows"
    rows.write.parquet(table_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir.path)
