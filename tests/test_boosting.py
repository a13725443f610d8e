"""Tests for gradient boosting with shared data passes, using Spark ML's boosted trees as the reference."""

import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, exp, floor, lit, pmod, xxhash64
from termwise.models import boosting
from termwise.models.families import Candidate
from termwise.models.scoring import with_probability
from termwise.models.training import (
    BINARY_LABEL_METADATA,
    TrainingSet,
    _boost_with_early_stopping,
    fit_boosted_models,
)


def make_synthetic_dataset(spark, num_rows, seed=0, partitions=3):
    """Generate continuous, binary, count and constant features, with a label that depends on most of them."""
    draws = [pmod(xxhash64("id", lit(seed), lit(i)), 10**6) / 10**6 for i in range(7)]
    features = [
        draws[0],
        draws[1] - 0.5,
        draws[2] < 0.2,
        floor(draws[3] * 6),
        lit(3),
        draws[4] < 0.5,
        draws[5],
    ]
    features = [column.cast("double") for column in features]
    odds = exp(
        3 * features[0] * features[5]
        - 4 * features[1]
        + features[2]
        - 0.3 * features[3]
        + features[6]
    )
    examples_df = spark.range(0, num_rows, 1, partitions).select(
        array_to_vector(array(*features)).alias("features"),
        (draws[6] < odds / (1 + odds))
        .cast("double")
        .alias("label", metadata=BINARY_LABEL_METADATA),
    )
    return TrainingSet(None, examples_df, partitions, has_both_outcomes=True)


def scores(model, dataset):
    return (
        with_probability(dataset.examples, model, "score")
        .select("score")
        .toPandas()
        .score
    )


def capture_spark_jobs(spark, action):
    """Run ``action`` and return its result along with the IDs of the Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, sc.statusTracker().getJobIdsForGroup(job_group)


@pytest.mark.parametrize(("rows", "depth"), [(12, 2), (2_000, 3), (25_000, 2)])
def test_boosted_trees_match_spark_ml(spark, monkeypatch, rows, depth):
    monkeypatch.setattr(boosting, "PASSES_PER_LINEAGE", 16)
    monkeypatch.setattr(boosting, "LEAST_PER_TASK", 10_000)
    train_set = make_synthetic_dataset(spark, rows)
    candidate = Candidate("boosted_trees", {"maxDepth": depth})
    actual = train_set.fit(candidate, 7)
    expected = _boost_with_early_stopping(candidate.estimator(7), train_set.examples)
    assert actual.treeWeights == expected.treeWeights and actual.getSeed() == 7
    test_set = make_synthetic_dataset(spark, 2_000, seed=1)
    np.testing.assert_allclose(
        scores(actual, test_set), scores(expected, test_set), atol=1e-9
    )
    np.testing.assert_allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=1e-9,
    )


def test_folds_share_passes_and_leave_no_persisted_rdds(spark):
    folds = [make_synthetic_dataset(spark, 500, seed) for seed in range(3)]
    candidate = Candidate("boosted_trees", {"maxIter": 25})
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    models, job_ids = capture_spark_jobs(
        spark, lambda: fit_boosted_models(folds, [candidate])
    )
    assert len(job_ids) < len(folds) * 25 * 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    reference_model = candidate.estimator().fit(folds[2].examples)
    np.testing.assert_allclose(
        scores(models[2][0], folds[2]), scores(reference_model, folds[2]), atol=1e-9
    )


def test_subsampling_rate_is_honoured(spark):
    train_set = make_synthetic_dataset(spark, 500)
    candidate = Candidate("boosted_trees", {"maxIter": 2, "subsamplingRate": 0.5})
    reference_model = candidate.estimator().fit(train_set.examples)
    np.testing.assert_allclose(
        scores(train_set.fit(candidate), train_set),
        scores(reference_model, train_set),
        atol=1e-9,
    )


def test_hyperparameter_candidates_share_passes(spark):
    train_set = make_synthetic_dataset(spark, 500)
    candidates = [
        Candidate("boosted_trees", {"maxIter": 12, "stepSize": step_size})
        for step_size in (0.2, 0.3, 0.5)
    ]
    (models,), job_ids = capture_spark_jobs(
        spark, lambda: fit_boosted_models([train_set], candidates)
    )
    assert len(job_ids) < len(candidates) * 12 * 2
    assert [model.treeWeights[1] for model in models] == [0.2, 0.3, 0.5]
    reference_model = candidates[1].estimator().fit(train_set.examples)
    np.testing.assert_allclose(
        scores(models[1], train_set), scores(reference_model, train_set), atol=1e-9
    )


def test_linear_model_coalesces_small_partitions_without_changing_coefficients(spark):
    train_set = make_synthetic_dataset(spark, 2_000, partitions=20)
    candidate = Candidate("logistic")
    tracker = spark.sparkContext.statusTracker()
    model, job_ids = capture_spark_jobs(spark, lambda: train_set.fit(candidate))
    scan_stage, aggregate_stage = map(
        tracker.getStageInfo, sorted(tracker.getJobInfo(max(job_ids)).stageIds)
    )
    assert (scan_stage.numTasks, aggregate_stage.numTasks) == (2, 1)
    reference_model = candidate.estimator().fit(train_set.examples)
    np.testing.assert_allclose(
        model.coefficients.toArray(), reference_model.coefficients.toArray(), atol=1e-8
    )
    assert train_set.tasks(Candidate("random_forest")) == 20


def test_packs_twelve_binary_features_per_code():
    values = np.random.default_rng(0).integers(0, 2, (500, 24)).astype(float)
    batch = pa.record_batch(
        [pa.array(values.tolist()), pa.array(values[:, 0])], ["features", "label"]
    )
    (encoded,) = boosting._encode_blocks(iter([batch]), [[0.5]] * 24)
    codes = np.frombuffer(encoded[0][0].as_py(), np.uint16).reshape(-1, len(values))
    assert len(codes) == 2
    (counts,) = boosting._compute_histograms(
        boosting._build_layout([[0.5]] * 24), codes, [None]
    )
    assert counts[:, :2].tolist() == [
        [len(values) - ones, ones] for ones in values.sum(axis=0)
    ]


def test_candidates_share_histograms_until_trees_diverge(spark, monkeypatch):
    captured_histograms = []
    original_learn = boosting._EnsembleState.learn
    monkeypatch.setattr(
        boosting._EnsembleState,
        "learn",
        lambda state, loss, histograms: captured_histograms.append(histograms)
        or original_learn(state, loss, histograms),
    )
    train_set = make_synthetic_dataset(spark, 500)
    candidates = [
        Candidate("boosted_trees", {"maxIter": 9, "minInstancesPerNode": min_instances})
        for min_instances in (1, 2, 60)
    ]
    (models,) = fit_boosted_models([train_set], candidates)
    assert (
        captured_histograms[0] is captured_histograms[1] is captured_histograms[2]
        and captured_histograms[-1] is not captured_histograms[-2]
    )
    for model, candidate in zip(models, candidates, strict=True):
        reference_model = candidate.estimator().fit(train_set.examples)
        np.testing.assert_allclose(
            scores(model, train_set), scores(reference_model, train_set), atol=1e-9
        )


def test_pass_over_many_small_folds_has_no_more_tasks_than_cores(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    task_counts = []
    original_reduce = RDD.reduce
    monkeypatch.setattr(
        RDD,
        "reduce",
        lambda rdd, func: task_counts.append(rdd.getNumPartitions())
        or original_reduce(rdd, func),
    )
    folds = [
        make_synthetic_dataset(spark, 100, seed, partitions=1)
        for seed in range(num_cores + 1)
    ]
    assert len(
        fit_boosted_models(folds, [Candidate("boosted_trees", {"maxIter": 1})])
    ) == len(folds)
    assert max(task_counts) <= num_cores


def test_blocks_are_persisted_deserialized_to_avoid_decompression(spark, monkeypatch):
    storage_levels, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: storage_levels.append(level) or original_persist(rdd, level),
    )
    make_synthetic_dataset(spark, 200).fit(Candidate("boosted_trees", {"maxIter": 2}))
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )
