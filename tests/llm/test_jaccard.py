"""Tests comparing the Jaccard join and connected components with brute force. All texts are synthetic."""

import random

import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from termwise.llm import incidence, jaccard, tokens
from termwise.llm.components import connected_components
from termwise.session import run_concurrently
from termwise.sources.scratch import create_literal_table
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.none() | strategies.text("aAb é\x00\n", max_size=40), max_size=8
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hash_sets = tokens.hash_shingles(
        tokens.hash_words(pa.array(texts, pa.string()), tokens.WHITESPACE_TABLE), 3
    ).sets()
    shingle_sets = [
        brute_force.shingles(brute_force.tokenize_on_whitespace(text), 3)
        for text in texts
    ]
    assert [[len(set(a) & set(b)) for a in hash_sets] for b in hash_sets] == [
        [len(a & b) for a in shingle_sets] for b in shingle_sets
    ]


def generate_near_duplicate_texts():
    """Generate a large near-duplicate cluster, a chain of overlapping texts, exact duplicates, a shared passage and threshold cases."""
    rng = random.Random(1)
    base_words = generate_text(1, 90).split()
    chain_words = generate_text(2, 400).split()
    shared_passage = generate_text(3, 50)

    def make_near_duplicate(num_edits):
        replacements = {
            rng.randrange(len(base_words)): rng.choice(["the", "of"])
            for _ in range(num_edits)
        }
        return " ".join(
            replacements.get(index, word) for index, word in enumerate(base_words)
        )

    texts = [
        *[make_near_duplicate(rng.randrange(4)) for _ in range(300)],
        *[" ".join(chain_words[start : start + 60]) for start in range(0, 300, 7)],
        *[f"{generate_text(seed, seed % 25)} {shared_passage}" for seed in range(60)],
        *[
            generate_text(4, 4 + num_shingles)
            for num_shingles in (3, 4, 74, 75, 100, 134)
        ],
        *[" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(150)],
        *[
            generate_text(5, 6_000),
            generate_text(5, 5_000),
            "Same\tWORDS",
            "same words",
            "É",
            "é",
            None,
            "",
        ],
    ]
    return dict(zip(rng.sample(range(-1_000, 1_000), len(texts)), texts, strict=True))


def test_jaccard_join_is_exact_with_many_chunks_slices_and_salts(spark, monkeypatch):
    monkeypatch.setattr(incidence, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "LAST_UNSALTED_LEVEL", 2)
    texts = generate_near_duplicate_texts()

    def assert_matches_brute_force(width, threshold_percent, slice_rows):
        actual_rows = jaccard.jaccard_join(
            make_documents_df(spark, texts), width, threshold_percent, slice_rows
        ).collect()
        assert sorted(map(tuple, actual_rows)) == brute_force.jaccard_join(
            texts, width, threshold_percent
        )

    run_concurrently(
        spark,
        lambda: assert_matches_brute_force(5, 75, 32),
        lambda: assert_matches_brute_force(3, 40, 512),
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(1)
    df = make_documents_df(
        spark,
        [(2, text), (2, text), (3, f"{text} more"), (None, text), (4, None), (5, None)],
    )
    df = df.withColumns(
        {name: lit(7) for name in ("size", "row", "leads", "component_id")}
    )
    joined_df, deduplicated_df = run_concurrently(
        spark,
        lambda: jaccard.jaccard_join(df),
        lambda: jaccard.drop_near_duplicates(df),
    )
    expected_cluster = [(2, 56, 2, 2), (2, 56, 2, 2), (3, 57, 2, 2)]
    assert_same_rows(
        joined_df, [*expected_cluster, (None, 56, None, 0), (4, 0, 4, 0), (5, 0, 5, 0)]
    )
    assert_same_rows(
        deduplicated_df,
        [(*row, 7, 7, 7, 7) for row in [(2, text), (None, text), (4, None), (5, None)]],
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(500, leaf) for leaf in range(100, 200)],
        (7, 7),
        (500, 100),
    ]
    actual_df = connected_components(
        create_literal_table(spark, [*edges, (None, 3)], "low long, high long"),
        "low",
        "high",
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        actual_df,
        [
            (node, component)
            for node, component in expected.items()
            if node != component
        ],
    )
