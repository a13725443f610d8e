"""Deterministic sampling and splitting based on a hash of each row's key and a seed.

Results are reproducible across runs and task retries, regardless of input order or partitioning.
Each operation salts the hash differently, so holdout splits and fold assignments are independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, when, xxhash64

from termwise.operators.ranking import with_position

SEED = 1
DRAW_SLICES = 4_096
TRAIN, HOLDOUT = "train", "holdout"


def hash_uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1), derived from the top 53 bits of a hash."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), *keys), 11) / float(2**53)


def sample_exact(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer."""
    return df.orderBy(hash_uniform(keys, seed, "sample"), *keys).limit(size)


def with_holdout_split(
    df: DataFrame, keys: Sequence[str], train_share: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column: ``train`` with probability ``train_share``, otherwise ``holdout``."""
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must lie between 0 and 1")
    return df.withColumn(
        "side",
        when(hash_uniform(keys, seed, "side") < train_share, TRAIN).otherwise(HOLDOUT),
    )


def with_random_position(
    df: DataFrame,
    group_by: Sequence[str],
    keys: Sequence[str],
    output_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based row index in random order within each group."""
    randomized = df.withColumn("_draw", hash_uniform(keys, seed, output_col))
    return with_position(
        randomized,
        group_by,
        ["_draw", *keys],
        output_col,
        floor(col("_draw") * DRAW_SLICES),
    ).drop("_draw")


def with_stratified_fold(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    folds: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``fold``, assigned round-robin in random order so per-label fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    indexed = with_random_position(df, [label_col], keys, "fold", seed)
    return indexed.withColumn("fold", (col("fold") % folds).cast("int"))
