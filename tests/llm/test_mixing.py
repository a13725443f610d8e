"""Tests for weighted source mixing using synthetic sources."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from termwise.llm.mixing import Mix, compute_document_sizes, water_fill
from termwise.session import map_concurrently
from termwise.sources.scratch import create_literal_table
from tests.llm import brute_force

WEIGHT_COLUMNS = "source string, weight double"


@pytest.mark.parametrize("budget_share", [0.01, 1.5, 5.0])
def test_water_filling_matches_capping_and_redistribution(spark, budget_share):
    sizes = {f"s{i}": i**3 % 500 for i in range(40)}
    weights = {source: float(i % 7) for i, source in enumerate(sizes)}
    rows = [(source, weights[source], size) for source, size in sizes.items()]
    targets_df = water_fill(
        create_literal_table(spark, rows, f"{WEIGHT_COLUMNS}, source_size long"),
        budget_share,
        max_epochs=2,
    )
    expected = brute_force.compute_capped_targets(
        sizes, weights, budget_share * sum(sizes.values()), 2
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_mix_is_deterministic_per_seed_and_preserves_edge_case_rows_and_columns(spark):
    sources = ["big"] * 200 + [None] * 40 + ["tiny"] * 2 + ["unweighted"] * 5
    rows = [(doc_id, "two words", source) for doc_id, source in enumerate(sources)]
    rows += [
        (240, "two words", "tiny"),
        (None, "two words", "tiny"),
        (999, None, "tiny"),
        (998, "two words", "big"),
    ]
    docs_df = create_literal_table(
        spark, rows, "doc_id long, text string, source string"
    )
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("key", "copies", "row", "epoch")}
    )
    weights = [
        ("big", 1.0),
        (None, 0.5),
        (None, 0.5),
        ("tiny", 9.0),
        ("absent", 1.0),
        ("unweighted", None),
    ]

    def run_mix(config):
        seed, partitions = config
        repartitioned_df = docs_df.repartition(partitions)
        mix = Mix.plan(
            compute_document_sizes(repartitioned_df),
            create_literal_table(spark, weights, WEIGHT_COLUMNS),
            seed=seed,
        )
        return Counter(mix.apply(repartitioned_df).collect())

    baseline, same_seed, different_seed = map_concurrently(
        spark, run_mix, [(1, 1), (1, 5), (2, 1)]
    )
    assert baseline == same_seed != different_seed
    assert Counter(row.source for row in baseline.elements()) == {
        "big": 119,
        None: 119,
        "tiny": 15,
    }
    assert {row[3:] for row in baseline} == {
        ("own", "own", "own", epoch) for epoch in (1, 2, 3)
    }
