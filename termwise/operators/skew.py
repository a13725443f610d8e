"""Skew-aware joins and row expansion that keep tasks balanced when a few keys hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from termwise.functions.codes import quoted

HOT_KEY_ROW_THRESHOLD = 10_000
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1_000
COPIES_PER_CHUNK = 10_000
# Compared with the planner's size estimate, which is the compressed size for a table on disk.
HASHED_BYTES_PER_TASK = 4 * 2**20


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        _estimated_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the most frequent hot keys, or ``None`` if there are no hot keys.

    Hot keys are detected from a sample. This only affects how work is distributed, never the result.
    """
    key_hash = xxhash64(*keys)
    counts = (
        df.select(*keys)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    hot_keys = counts.filter(
        col("count") >= HOT_KEY_ROW_THRESHOLD * HOT_KEY_SAMPLE_FRACTION
    )
    hot_hashes = [
        row.digest
        for row in hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    representative_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per join key, handling key skew in ``df``.

    A small table is broadcast. Otherwise rows with hot keys, including null, are salted by the
    ``spread_by`` columns, and only the lookup rows for those keys are replicated for every salt.
    If the table is small enough per partition, a shuffle hash join is used to avoid a sort.
    A stream cannot be sampled for hot keys, so it needs a static ``representative_df`` to sample instead.
    """
    if can_broadcast(table):
        return df.join(broadcast(table), list(join_keys), "left")
    is_hot = hot_key_condition(
        df if representative_df is None else representative_df, join_keys
    )
    use_hash_join = _estimated_size_bytes(
        table
    ) <= HASHED_BYTES_PER_TASK * shuffle_partitions(table)

    def left_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.join(
            right.hint("shuffle_hash") if use_hash_join else right, on, "left"
        )

    if is_hot is None:
        return left_join(df, table, list(join_keys))
    num_salts = 4 * shuffle_partitions(table)
    salt = when(is_hot, pmod(xxhash64(*spread_by), num_salts).cast("int")).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = left_join(
        df.withColumn("_salt", salt),
        table.withColumn("_salt", exploded_salts),
        [*join_keys, "_salt"],
    )
    return salted.drop("_salt")


def join_group_summary(
    df: DataFrame, summary: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Left-join each group's summary row to the group's rows using null-safe equality.

    Each side gets its own shuffle, so adaptive query execution can broadcast the summary once
    its size is known, or otherwise split the skewed partitions.
    """
    key_aliases = {name: f"_other_{name}" for name in group_by}
    join_condition = expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(alias)}" for name, alias in key_aliases.items()
        )
    )
    return df.join(
        summary.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def repeat_rows(df: DataFrame, count_col: str, number: str) -> DataFrame:
    """Replicate each row by its ``count_col`` value, adding a 1-based copy index in the ``number`` column.

    Copies are generated in chunks, so one row's expansion can run on as many tasks as it has chunks.
    """
    num_copies = col(count_col).cast("long")
    chunk_start = col("_first_copy")
    chunks = df.filter(num_copies > 0).withColumn(
        "_first_copy",
        explode(sequence(lit(1).cast("long"), num_copies, lit(COPIES_PER_CHUNK))),
    )
    repartitioned = chunks.repartition(shuffle_partitions(df), *chunks.columns)
    copy_indices = sequence(
        chunk_start, least(chunk_start + (COPIES_PER_CHUNK - 1), num_copies)
    )
    return repartitioned.withColumn(number, explode(copy_indices)).drop("_first_copy")


def _estimated_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
