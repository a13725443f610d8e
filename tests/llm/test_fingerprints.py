"""Tests for homomorphic fingerprints. All texts are synthetic."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col

from termwise.llm.fingerprints import (
    delete,
    fingerprint,
    merge_fingerprints,
    estimate_cosine_similarity,
)
from termwise.sources.scratch import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_executed_plan


def plain_fingerprint(text):
    digests = [
        hashlib.sha512(line.encode()).hexdigest()
        for line in re.split("[\r\n]", text or "")
        if line
    ]
    return "".join(
        f"{sum(2 * int(digest[lane], 16) - 15 for digest in digests) % 2**32:08X}"
        for lane in range(128)
    )


def generate_lines(seeds):
    return "\n".join(generate_text(seed, 5) for seed in seeds)


def test_fingerprints_match_reference_without_python_udfs_or_shuffles(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a\nb",
                "b\r\n\r\na\n",
                "a\nb\na",
                generate_lines(range(3_000)),
            ]
        )
    )
    fingerprints_df = make_documents_df(spark, texts).select(
        "doc_id", fingerprint("text")
    )
    assert dict(fingerprints_df.collect()) == {
        doc_id: plain_fingerprint(text) for doc_id, text in texts.items()
    }
    assert not re.search("Python|Exchange", get_executed_plan(fingerprints_df))


def test_fingerprints_update_incrementally_from_changed_paragraphs(spark):
    edits = [
        (generate_lines(range(50)), generate_lines([7, 8]), generate_lines([99, 3])),
        ("a", "a", None),
    ]
    edits_df = create_literal_table(
        spark, edits, "text string, removed string, added string"
    )
    updated_fingerprint = merge_fingerprints(
        delete(fingerprint("text"), fingerprint("removed")), fingerprint("added")
    )
    expected_texts = [generate_lines([99, 3, *range(7), *range(9, 50)]), ""]
    assert [value for (value,) in edits_df.select(updated_fingerprint).collect()] == [
        plain_fingerprint(text) for text in expected_texts
    ]


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    base_text = generate_lines(range(200))
    text_pairs = [
        (base_text, generate_lines(range(shift, 200 + shift)))
        for shift in (0, 20, 100, 200)
    ] + [("", None), ("", base_text)]
    fingerprint_pairs = [
        *[tuple(map(plain_fingerprint, pair)) for pair in text_pairs],
        (plain_fingerprint(base_text), None),
    ]
    similarity_df = create_literal_table(
        spark, fingerprint_pairs, "first string, second string"
    ).select(estimate_cosine_similarity(col("first"), col("second")))
    expected_estimates = [pytest.approx(overlap, abs=0.15) for overlap in (0.9, 0.5, 0)]
    assert [value for (value,) in similarity_df.collect()] == [
        1,
        *expected_estimates,
        1,
        0,
        None,
    ]
