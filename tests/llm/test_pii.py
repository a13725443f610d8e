"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

import pytest

from termwise.llm.pii import PiiDetector
from termwise.llm.pii_surrogates import generate_surrogate_examples
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_surrogate_examples(spark))


def evaluate_on_texts(spark, texts, expression):
    return [
        value
        for _, value in sorted(
            make_documents_df(spark, enumerate(texts))
            .select("doc_id", expression)
            .collect()
        )
    ]


def test_base_spans_match_brute_force_on_fuzzed_and_very_long_texts(spark, detector):
    rng = random.Random(3)
    fragments = [
        *"a@.+- ()😀\n",
        "0",
        "1",
        "25",
        "256",
        "0255",
        "1.2.",
        "x@y.z",
        "4111 1111 1111 1111",
        "+49 30 ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        None,
        "",
        "7" * 50_000,
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "😀 a@b.co, " * 1_000,
    ]
    spans_per_doc = evaluate_on_texts(
        spark, [*texts, "a" * 300_000 + "@"], detector.spans("text")
    )
    assert [
        [span[:-1] for span in spans if span.is_base] for spans in spans_per_doc
    ] == [
        *[
            [
                (start, kind, end)
                for kind, start, end in brute_force.find_base_pii_spans(text)
            ]
            for text in texts
        ],
        [],
    ]


def test_trees_distinguish_unseen_pii_from_hard_negatives(spark, detector):
    examples = (
        generate_surrogate_examples(spark, variants=2, seed=1)
        .withColumn("found", detector.spans("text"))
        .collect()
    )

    def is_covered(row):
        return any(
            span.start <= row.spans[0].start and span.end >= row.spans[0].end
            for span in row.found
        )

    positives = [row for row in examples if row.spans]
    negatives = [row for row in examples if not row.spans]
    assert sum(map(is_covered, positives)) > 0.95 * len(positives)
    assert sum(
        any(not span.is_base for span in row.found) for row in negatives
    ) < 0.05 * len(negatives)


def test_redaction_uses_context_merges_overlaps_and_preserves_non_pii(spark, detector):
    non_pii_texts = [
        None,
        "",
        "Under licence 2.0 in 2019.",
        "See order 5555444433331112.",
        f"commit {'a1b2' * 10}",
    ]
    expected_redactions = {
        "😀 ann@example.org, 10.0.0.1\n": "😀 <EMAIL>, <IP>\n",
        "mail 10.0.0.1@example.org now": "mail <EMAIL> now",
        "Her card is 5555444433331112.": "Her card is <CARD>.",
        "Call (555) 010-4477 or ann [at] example [dot] org": "Call <PHONE> or <EMAIL>",
        'token = "0f3a9c27d41be5806f3a9c27d41be580"': 'token = "<SECRET>"',
    }
    assert evaluate_on_texts(
        spark, [*non_pii_texts, *expected_redactions], detector.redact("text")
    ) == [*non_pii_texts, *expected_redactions.values()]


def test_base_rules_run_in_jvm_without_shuffle_when_training_set_is_empty(spark):
    base_detector = PiiDetector.fit(generate_surrogate_examples(spark).limit(0))
    redacted_df = make_documents_df(spark, {1: "a@b.co 555-010-4477"}).select(
        base_detector.redact("text")
    )
    assert redacted_df.first()[0] == "<EMAIL> 555-010-4477"
    assert not any(
        node in get_executed_plan(redacted_df) for node in ("Python", "Exchange", "UDF")
    )
