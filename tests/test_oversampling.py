"""Tests for k-nearest-neighbour search, checked against brute force, and the SMOTE oversampling that uses it."""

import tracemalloc
from collections import Counter
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from termwise import FALL
from termwise.models.fold_neighbours import fold_neighbours
from termwise.models.oversampling import generate_smote_samples
from termwise.models.preparation import FeaturePreprocessor, input_columns
from termwise.operators import neighbours
from termwise.plans import inputs, inputs_sql
from termwise.session import run_concurrently
from termwise.sources.scratch import materialize, create_literal_table
from tests.support import assert_same_rows, write_reordered_copy, query_duckdb

KEY = ["student_id", "start_term"]
NEIGHBOUR = ["neighbour_id", "neighbour_term"]


def compute_knn_distances(vectors, k=5):
    return np.array(
        [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[1 : k + 1]
            for vector in vectors
        ]
    )


@pytest.mark.parametrize(
    ("cell_points", "cells_per_tree"), [(4_096, 512), (100, 512), (30, 8)]
)
def test_knn_matches_brute_force_at_any_tree_depth(
    spark, monkeypatch, cell_points, cells_per_tree
):
    monkeypatch.setattr(neighbours, "POINTS_PER_SHARD", 250)
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [
            rng.normal(0, 30, 900).round(),
            rng.normal(size=900),
            rng.random((900, 4)) < 0.2,
        ]
    )
    features[:300] = features[0]
    features[300:303, 0] = 5_000
    datasets = [
        vectors.astype(np.float32).astype(float)
        for vectors in (features, features[-3:], features[:1])
    ]
    rows = [
        (search_id, *point)
        for search_id, vectors in enumerate(datasets)
        for point in enumerate(vectors)
    ]
    points_df = create_literal_table(
        spark, rows, "search int, point int, vector array<double>"
    )

    result = neighbours.nearest_neighbours(
        points_df, 5, cell_points, cells_per_tree
    ).collect()
    actual = {
        (search_id, point_id): neighbour_ids
        for search_id, point_id, neighbour_ids in result
    }
    assert len(result) == len(rows)
    for search_id, vectors in enumerate(datasets):
        for point_id, vector in enumerate(vectors):
            by_distance = np.argsort(
                np.square(vectors - vector).sum(axis=1), kind="stable"
            )
            assert (
                actual[search_id, point_id]
                == [other_id for other_id in by_distance if other_id != point_id][:5]
            )


def test_query_shard_peak_memory_is_below_total_vector_size():
    def to_list_array(vectors):
        return pa.FixedSizeListArray.from_arrays(vectors.ravel(), 28).cast(
            pa.list_(pa.float32())
        )

    vectors = np.random.default_rng(1).random((neighbours.POINTS_PER_SHARD, 28))
    ids = np.arange(len(vectors))
    queries = pa.table(
        {
            "cell": 0 * ids,
            "point": ids,
            "vector": to_list_array(vectors),
            "reach": 0 * ids + 99.0,
        }
    )
    boxes = pa.table(
        {
            "node": np.arange(8),
            "low": to_list_array(np.zeros((8, 28))),
            "high": to_list_array(np.ones((8, 28))),
        }
    )
    tracemalloc.start()
    try:
        routed = neighbours._with_nodes(
            queries, boxes, neighbours._find_boxes_within_radius
        )
        matches = neighbours._search_other_cell(queries, queries.slice(0, 50), 1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < vectors.nbytes
    assert matches.num_rows == len(vectors) and routed["nodes"].to_pylist() == [
        list(range(8))
    ] * len(vectors)


@pytest.mark.parametrize("count", [6, 21])
def test_cell_search_is_exact_without_ranking_all_distances(monkeypatch, count):
    input_sizes, original_partition = [], np.partition
    monkeypatch.setattr(
        np,
        "partition",
        lambda arr, kth, axis: input_sizes.append(arr.size)
        or original_partition(arr, kth, axis),
    )
    vectors = np.random.default_rng(4).integers(0, 12, (3_000, 4)).astype(float)
    query_idx, candidate_idx = neighbours._find_candidate_pairs(
        vectors[-100:], vectors, np.full(100, np.inf), count
    )
    distances = np.square(vectors[-100:, None] - vectors).sum(axis=2)
    nearest = np.nonzero(distances <= np.sort(distances)[:, [count - 1]])
    assert set(zip(*nearest, strict=True)) <= set(
        zip(query_idx, candidate_idx, strict=True)
    )
    assert (
        len(query_idx) < 2 * len(nearest[0]) and sum(input_sizes) < distances.size / 8
    )


def test_materialized_points_are_not_duplicated_per_searched_cell(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    rows = [
        (0, *point)
        for point in enumerate(np.random.default_rng(6).normal(size=(400, 10)))
    ]
    points_df = create_literal_table(
        spark, rows, "search int, point int, vector array<double>"
    )
    assert neighbours.nearest_neighbours(points_df, 5, 50).count() == len(rows)
    assert max(df.count() for df in materialized_dfs) == len(rows)


def test_vectors_are_shuffled_between_cells_as_binary(spark, monkeypatch):
    dtypes = []
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: dtypes.extend(df.dtypes) or materialize(df),
    )
    rows = [
        (0, *point)
        for point in enumerate(np.random.default_rng(7).normal(size=(200, 4)))
    ]
    neighbours.nearest_neighbours(
        create_literal_table(
            spark, rows, "search int, point int, vector array<double>"
        ),
        5,
        50,
    )
    assert [dtype for name, dtype in dtypes if name == "vector"] == [
        "array<float>",
        "binary",
        "binary",
        "binary",
    ]


def test_knn_returns_neighbours_only_for_query_points(spark):
    vectors = (
        np.random.default_rng(2).normal(size=(400, 3)).astype(np.float32).astype(float)
    )
    vectors[:20] = vectors[0]
    rows = [(0, *point) for point in enumerate(vectors)]
    points_df = create_literal_table(
        spark, rows, "search int, point int, vector array<double>"
    )
    query_ids = [1, 15, 333]
    result = neighbours.nearest_neighbours(
        points_df, 5, 50, asking=when(col("point").isin(query_ids), True)
    ).collect()
    assert sorted(row.point for row in result) == query_ids
    for _, point_id, neighbour_ids in result:
        by_distance = np.argsort(
            np.square(vectors - vectors[point_id]).sum(axis=1), kind="stable"
        )
        assert (
            neighbour_ids
            == [other_id for other_id in by_distance if other_id != point_id][:5]
        )


def test_shared_knn_search_matches_per_fold_searches(spark):
    values = np.random.default_rng(3).normal(size=(300, 2)).astype(np.float32).tolist()
    rows = [(i, None if i % 7 == 0 else x, y) for i, (x, y) in enumerate(values)]
    students_df = create_literal_table(spark, rows, "id int, x double, y double")
    base_preprocessor = FeaturePreprocessor({"x": 0, "y": 0}, {}, {})
    # The last three folds are too sparse for the shared candidate lists, or include rows outside the first fold.
    folds = {
        "id < 290": base_preprocessor,
        "id < 290 AND id % 5 != 0": replace(
            base_preprocessor, fills={"x": 0.0625, "y": 0}
        ),
        "id < 290 AND id % 5 != 1": replace(
            base_preprocessor, scales={"x": 1.125, "y": 0.875}
        ),
        "id < 290 AND id % 6 = 0": base_preprocessor,
        "id < 3": base_preprocessor,
        "id >= 290": base_preprocessor,
    }
    fold_dfs = [
        students_df.where(condition).select(
            lit(search_id),
            "id",
            expr("999 - id") + search_id,
            preprocessor.numeric_array(),
        )
        for search_id, (condition, preprocessor) in enumerate(folds.items())
    ]
    points_df = materialize(
        reduce(DataFrame.union, fold_dfs)
        .toDF("search", "id", "point", "vector")
        .coalesce(2)
    )
    shared, per_fold = run_concurrently(
        spark,
        lambda: fold_neighbours(
            points_df, 5, students_df, list(folds.values())
        ).collect(),
        lambda: neighbours.nearest_neighbours(points_df, 5).collect(),
    )
    assert sorted(shared) == sorted(per_fold)


def test_smote_handles_singleton_minority_balanced_and_single_class_inputs(spark):
    labels = {0: [1, 0, 0, 0], 1: [0, 1], 2: [1, 1], 3: [0, 0, *[1] * 7]}
    rows = [
        (search_id, i, label, [float(i)])
        for search_id, group in labels.items()
        for i, label in enumerate(group)
    ]
    samples = generate_smote_samples(
        create_literal_table(
            spark, rows, "search int, id int, label int, vector array<double>"
        )
    ).collect()
    assert Counter((row.search, row.label) for row in samples) == {(0, 1): 2, (3, 0): 5}
    assert all(
        (row.neighbour, row.vector) == (0, [0.0]) for row in samples if row.search == 0
    )
    assert sorted(Counter(row.id for row in samples if row.search == 3).values()) == [
        2,
        3,
    ]


@pytest.fixture(scope="module")
def training(sample_dir):
    return (
        query_duckdb(inputs_sql.PREPARED_FALL_INPUTS, sample_dir)
        .query("start_term != '2022FA'")
        .set_index(KEY)
    )


@pytest.fixture(scope="module")
def minority(training):
    return training.query("retained == 0")[input_columns(FALL)].sort_index()


def lookup_vectors(vectors_pdf, keys_pdf, key_cols):
    return vectors_pdf.loc[list(keys_pdf[key_cols].itertuples(index=False))].to_numpy()


def test_minority_neighbours_match_brute_force(spark, sample_dir, minority):
    pairs = (
        inputs.minority_neighbours(spark, sample_dir)
        .toPandas()
        .sort_values([*KEY, "neighbour_rank"])
    )
    diffs = lookup_vectors(minority, pairs, KEY) - lookup_vectors(
        minority, pairs, NEIGHBOUR
    )
    np.testing.assert_allclose(pairs.distance, np.linalg.norm(diffs, axis=1), atol=1e-9)
    np.testing.assert_allclose(
        pairs.distance, compute_knn_distances(minority.to_numpy()).ravel(), atol=1e-5
    )


def test_smote_balances_classes_regardless_of_input_order(
    spark, sample_dir, tmp_path, training, minority
):
    synthetic_df, reordered_df = run_concurrently(
        spark,
        lambda: inputs.smote_oversample(spark, sample_dir),
        lambda: inputs.smote_oversample(
            spark, write_reordered_copy(sample_dir, tmp_path)
        ),
    )
    assert_same_rows(reordered_df, synthetic_df)

    samples = synthetic_df.toPandas()
    assert len(samples) + len(minority) == (training.retained == 1).sum()
    copy_stats = samples.groupby(KEY).copy_number.agg(["max", "nunique", "size"])
    assert (copy_stats.nunique(axis=1) == 1).all() and copy_stats[
        "size"
    ].max() - copy_stats["size"].min() <= 1
    assert samples.weight.between(
        0, 1
    ).all() and samples.weight.mean() == pytest.approx(0.5, abs=0.05)

    base_vectors = lookup_vectors(minority, samples, KEY)
    neighbour_vectors = lookup_vectors(minority, samples, NEIGHBOUR)
    interpolated = base_vectors + samples.weight.to_numpy()[:, None] * (
        neighbour_vectors - base_vectors
    )
    np.testing.assert_allclose(samples[input_columns(FALL)], interpolated, atol=1e-9)
    kth_distances = minority.assign(
        fifth=compute_knn_distances(minority.to_numpy())[:, -1]
    ).fifth
    assert (
        np.linalg.norm(neighbour_vectors - base_vectors, axis=1)
        <= lookup_vectors(kth_distances, samples, KEY) + 1e-5
    ).all()
