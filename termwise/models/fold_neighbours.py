"""Nearest neighbours for every cross-validation fold, derived from one search of the full dataset.

Each fold holds out only a small fraction of the rows, so a student's nearest neighbours in a fold are almost
always in a larger candidate list from the full dataset. Each fold filters out its held-out students and re-ranks
the rest using its own imputation values and scales. Students with too few remaining candidates fall back to a
separate search within that fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit, struct

from termwise.models.preparation import FeaturePreprocessor
from termwise.operators.neighbours import POINT_KEY, nearest_neighbours
from termwise.operators.skew import lookup_join
from termwise.session import pickle_module_by_value
from termwise.sources.scratch import materialize

pickle_module_by_value(__name__)

# With five folds and five neighbours, about one candidate list in a hundred million needs the fallback search.
CANDIDATES_PER_NEIGHBOUR = 4


def fold_neighbours(
    points: DataFrame,
    k: int,
    students: DataFrame,
    preparers: Sequence[FeaturePreprocessor],
) -> DataFrame:
    """Find neighbours as :func:`nearest_neighbours` does, where every search is a subset of search 0.

    Args:
        points: A materialized DataFrame with ``search``, ``point``, ``vector`` and the student's ``id``.
        k: The number of neighbours to find.
        students: One row per ``id`` with its numeric features, before nulls are imputed.
        preparers: The preprocessors that built the vectors from those features, indexed by search.
    """
    feature_cols = list(preparers[0].fills)
    fills = np.array(
        [
            [preprocessor.fills[name] for name in feature_cols]
            for preprocessor in preparers
        ]
    )
    scales = np.array(
        [
            [preprocessor.scales.get(name, 1.0) or np.inf for name in feature_cols]
            for preprocessor in preparers
        ]
    )
    feature_array = expr(
        f"array({', '.join(f'float({name})' for name in feature_cols)}) AS inputs"
    )
    # The student's point ID in each search, or -1 where the student is held out.
    point_ids = array(
        *[
            expr(f"max(IF(search = {search}, point, -1L))")
            for search in range(len(preparers))
        ]
    )
    indexed_df = (
        points.groupBy("id")
        .agg(point_ids.alias("numbers"))
        .filter("numbers[0] >= 0")
        .join(students, "id")
    )
    profiles_df = materialize(
        indexed_df.select(
            expr("numbers[0] AS point"), struct("numbers", feature_array).alias("own")
        )
    )

    global_neighbours_df = nearest_neighbours(
        points.filter("search = 0"), CANDIDATES_PER_NEIGHBOUR * k
    )
    pairs_df = materialize(
        global_neighbours_df.select("point", explode("neighbours").alias("other"))
    )
    lookup_df = profiles_df.selectExpr("point AS other", "own AS listed")
    candidates_df = (
        lookup_join(pairs_df, lookup_df, ["other"], ["point"])
        .groupBy("point")
        .agg(collect_list("listed").alias("listed"))
    )
    rank_candidates = partial(
        _rank_neighbours_per_search, k=k, fills=fills, scales=scales
    )
    ranked_df = candidates_df.join(profiles_df, "point").mapInArrow(
        rank_candidates, "search int, point bigint, neighbours array<bigint>"
    )
    neighbours_df = materialize(ranked_df)

    unmatched_df = materialize(
        points.select(*POINT_KEY).join(neighbours_df, list(POINT_KEY), "left_anti")
    )
    fallback_searches = [
        row.search for row in unmatched_df.select("search").distinct().collect()
    ]
    if not fallback_searches:
        return neighbours_df
    flags_df = unmatched_df.withColumn("left_short", lit(True))
    fallback_df = materialize(
        points.filter(col("search").isin(fallback_searches)).join(
            flags_df, list(POINT_KEY), "left"
        )
    )
    return neighbours_df.union(
        nearest_neighbours(fallback_df, k, asking=col("left_short"))
    )


def _rank_neighbours_per_search(
    batches: Iterator[pa.RecordBatch], k: int, fills: np.ndarray, scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest neighbours per search for points with at least ``k`` candidates, breaking ties by lowest point ID."""

    def unpack_profiles(
        profiles: pa.StructArray, num_rows: int
    ) -> Iterator[np.ndarray]:
        for field, width in zip(profiles.flatten(), fills.shape, strict=True):
            yield field.flatten().to_numpy(zero_copy_only=False).reshape(
                num_rows, -1, width
            )

    for batch in batches:
        query_ids, query_features = unpack_profiles(batch["own"], batch.num_rows)
        candidate_ids, candidate_features = unpack_profiles(
            batch["listed"].flatten(), batch.num_rows
        )
        for search, (fill, scale) in enumerate(zip(fills, scales, strict=True)):
            mask = (query_ids[:, 0, search] >= 0) & (
                (candidate_ids[:, :, search] >= 0).sum(axis=1) >= k
            )
            if not mask.any():
                continue
            queries, candidates = (
                np.where(np.isnan(x), fill, x)
                for x in (query_features[mask], candidate_features[mask])
            )
            point_ids = candidate_ids[mask, :, search]
            distances = np.where(
                point_ids >= 0,
                np.square((queries - candidates) / scale).sum(axis=2),
                np.inf,
            )
            nearest_ids = np.take_along_axis(
                point_ids, np.lexsort((point_ids, distances))[:, :k], axis=1
            )
            neighbours = pa.FixedSizeListArray.from_arrays(nearest_ids.ravel(), k).cast(
                pa.list_(pa.int64())
            )
            columns = [
                np.full(len(nearest_ids), search, np.int32),
                query_ids[mask, 0, search],
                neighbours,
            ]
            yield pa.record_batch(columns, names=[*POINT_KEY, "neighbours"])
