"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002).

Input DataFrames have the columns ``search``, ``id``, ``label`` and ``vector``. ``search`` identifies
one of a small number of independent datasets, so all cross-validation folds can share the same Spark jobs.
A dataset's minority class is its less frequent label, or 0 on a tie.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    floor,
    get,
    row_number,
    size,
)

from termwise.operators.neighbours import POINT_KEY, nearest_neighbours
from termwise.operators.sampling import SEED, hash_uniform, with_random_position
from termwise.operators.skew import lookup_join, repeat_rows
from termwise.sources.scratch import materialize, create_literal_table

NUM_NEIGHBOURS = 5


def find_minority_neighbours(
    examples_df: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return the ``k`` nearest minority neighbours of each minority example as ``neighbour``, ``distance`` and ``neighbour_rank``."""
    minority_df = _index_minority_examples(
        examples_df, _minority_class_stats(examples_df), SEED
    )
    pairs_df = nearest_neighbours(minority_df, k).select(
        *POINT_KEY, explode("neighbours").alias("other")
    )
    squared_diffs = "zip_with(vector, neighbour_vector, (own, other) -> (own - other) * (own - other))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, gap) -> total + gap)) AS distance"
    )
    distances_df = _join_pair_endpoints(pairs_df, minority_df).select(
        *POINT_KEY, "id", "neighbour", distance
    )
    distance_window = Window.partitionBy(*POINT_KEY).orderBy("distance", "neighbour")
    return distances_df.withColumn(
        "neighbour_rank", row_number().over(distance_window)
    ).drop("point")


def generate_smote_samples(
    examples_df: DataFrame,
    k: int = NUM_NEIGHBOURS,
    seed: int = SEED,
    find_neighbours: Callable[[DataFrame, int], DataFrame] = nearest_neighbours,
) -> DataFrame:
    """Generate exactly enough synthetic minority examples to balance the two classes.

    Each sample interpolates, by a uniform random ``weight``, between a parent example and a ``neighbour``
    drawn from its ``k`` nearest, and inherits the parent's other columns. Samples are spread evenly across
    parents and numbered from 1 per parent in ``copy_number``. A parent with no neighbours is paired with itself.
    """
    class_stats_df = _minority_class_stats(examples_df)
    minority_df = _index_minority_examples(examples_df, class_stats_df, seed)
    # Point IDs are assigned randomly, so allocating the remainder to the lowest IDs is unbiased.
    sample_counts_df = (
        find_neighbours(minority_df, k)
        .join(class_stats_df, "search")
        .selectExpr(
            *POINT_KEY,
            "neighbours",
            "shortfall DIV size + IF(point < shortfall % size, 1, 0) AS copies",
        )
    )
    sample_key = ["point", "copy_number"]
    neighbour = get(
        "neighbours",
        floor(hash_uniform(sample_key, seed, "neighbour") * size("neighbours")).cast(
            "int"
        ),
    )
    pairs_df = repeat_rows(sample_counts_df, "copies", "copy_number").select(
        "search",
        *sample_key,
        coalesce(neighbour, "point").alias("other"),
        hash_uniform(sample_key, seed, "weight").alias("weight"),
    )
    interpolated_vector = expr(
        "zip_with(vector, neighbour_vector, (own, other) -> own + weight * (other - own))"
    )
    synthetic_df = _join_pair_endpoints(pairs_df, minority_df).withColumn(
        "vector", interpolated_vector
    )
    return synthetic_df.select(
        *examples_df.columns, "copy_number", "neighbour", "weight"
    )


def _minority_class_stats(examples_df: DataFrame) -> DataFrame:
    """Return the minority class's ``label``, ``size`` and ``shortfall``. With one row per search, it is safe to broadcast."""
    class_counts: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for search, label, count in (
        examples_df.groupBy("search", "label").count().collect()
    ):
        class_counts[search][label] = count
    rows = [
        (search, sizes.index(min(sizes)), min(sizes), max(sizes) - min(sizes))
        for search, sizes in class_counts.items()
    ]
    return broadcast(
        create_literal_table(
            examples_df.sparkSession,
            rows,
            "search int, label int, size bigint, shortfall bigint",
        )
    )


def _index_minority_examples(
    examples_df: DataFrame, class_stats_df: DataFrame, seed: int
) -> DataFrame:
    """Materialize the minority examples with an integer ``point`` ID, which is much cheaper to shuffle and sort than ``id``."""
    minority_df = examples_df.join(class_stats_df, ["search", "label"], "left_semi")
    return materialize(
        with_random_position(minority_df, ["search"], ["id"], "point", seed)
    )


def _join_pair_endpoints(pairs_df: DataFrame, minority_df: DataFrame) -> DataFrame:
    """Join each pair to its ``point`` and ``other`` examples. Many identical examples can skew the ``other`` join key."""
    lookup_df = minority_df.selectExpr(
        "search", "point AS other", "id AS neighbour", "vector AS neighbour_vector"
    )
    return lookup_join(
        materialize(pairs_df), lookup_df, ["search", "other"], pairs_df.columns
    ).join(minority_df, list(POINT_KEY))
