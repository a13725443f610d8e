"""Tests for each corpus query on sample, edge-case and empty tables."""

import base64
import hashlib
import zlib

import pytest

from termwise.llm import queries, queries_sql
from termwise.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.corpus import assert_matches_sql
from tests.support import auc, read_rows, mark_query


def parametrize_corpora(query):
    fixture_names = ("sample_dir", "odd_corpus", "empty_corpus")
    return pytest.mark.parametrize(
        "corpus",
        [
            pytest.param(name, marks=mark_query(query, on=name))
            for name in fixture_names
        ],
    )


def read_column_by_id(run, table, column):
    """Return a source column's values keyed by the table's ID (its first column)."""
    return {
        next(iter(row.values())): row[column] for row in read_rows(run.data_dir, table)
    }


def pair_rows_with_text(run):
    """Assert that there is one result row per document, then pair each row with its document's text."""
    texts = read_column_by_id(run, "documents", "text")
    rows = run.result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return [(row, texts[row.doc_id]) for row in rows]


@parametrize_corpora(queries.near_copies)
def test_near_duplicates_match_brute_force(run, corpus):
    assert sorted(map(tuple, run.result.collect())) == brute_force.jaccard_join(
        read_column_by_id(run, "documents", "text")
    )


@parametrize_corpora(queries.toxicity_scores)
def test_detects_toxicity_in_held_out_documents(run, corpus):
    rows = pair_rows_with_text(run)
    labels = read_column_by_id(run, "labels", "toxic")
    for row, _ in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    if corpus == "sample_dir":
        eval_rows = [row for row, _ in rows if row.held_out and row.doc_id in labels]
        assert (
            sum(row.predicted == labels[row.doc_id] for row in eval_rows)
            / len(eval_rows)
            > 0.9
        )
        assert (
            auc(
                [labels[row.doc_id] for row in eval_rows],
                [row.score for row in eval_rows],
            )
            > 0.8
        )


@parametrize_corpora(queries.personal_data)
def test_base_pii_spans_match_brute_force_and_are_preserved(run, corpus):
    for row, text in pair_rows_with_text(run):
        spans = brute_force.find_base_pii_spans(
            text if text and not text.isalpha() else ""
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


@parametrize_corpora(queries.archived_pages)
def test_archived_pages_round_trip_with_payload_digests(run, corpus):
    assert_matches_sql(run.result, queries_sql.PAGE_REVISITS, run.data_dir)
    pages = read_column_by_id(run, "pages", "html")
    for row in run.result.collect():
        digest = hashlib.sha1((pages[row.page_id] or "").encode()).digest()
        assert row.payload_digest == base64.b32encode(digest).decode()


@parametrize_corpora(queries.document_licences)
def test_base_licence_phrases_match_sql_and_are_preserved(run, corpus):
    assert_matches_sql(run.result, queries_sql.BASE_LICENCE_PHRASES, run.data_dir)
    for row, text in pair_rows_with_text(run):
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == (
            "general public license, version 3" in (text or "").lower()
        )
        assert row.score == (1 if row.labels else 0)


@parametrize_corpora(queries.url_verdicts)
def test_url_rules_match_sql_and_determine_verdicts(run, corpus):
    assert_matches_sql(run.result, queries_sql.MATCHING_URL_RULES, run.data_dir)
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in queries.URL_RULES} | {
        None: {"allow", "block"}
    }
    assert all(
        row.verdict in verdicts_by_rule[row.rule] for row in run.result.collect()
    )


@parametrize_corpora(queries.source_mix)
def test_each_source_is_within_half_a_document_of_its_redistributed_target(run, corpus):
    assert_matches_sql(run.result, queries_sql.SOURCE_SIZES, run.data_dir)
    rows = run.result.collect()
    sizes = {row.source: row.source_size for row in rows}
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    for source, target in brute_force.compute_capped_targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


@parametrize_corpora(queries.document_languages)
def test_identifies_languages_in_held_out_documents(run, corpus):
    rows = pair_rows_with_text(run)
    languages = read_column_by_id(run, "documents", "lang")
    for row, text in rows:
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
            and 0 <= row.score <= 1
        )
        assert row.lang_pred in (
            set(languages.values()) if any(map(str.isalpha, text or "")) else {"und"}
        )
    if corpus == "sample_dir":
        is_correct = [
            row.lang_pred == languages[row.doc_id] for row, _ in rows if row.held_out
        ]
        assert sum(is_correct) / len(is_correct) > 0.98


@parametrize_corpora(queries.benchmark_leaks)
def test_benchmark_contamination_matches_brute_force(run, corpus):
    items = [
        (row["item_id"] or 0, row["text"])
        for row in read_rows(run.data_dir, "benchmark")
    ]
    expected = brute_force.leaks(read_column_by_id(run, "documents", "text"), items)
    assert any(expected.values()) == (corpus != "empty_corpus")
    for row, _ in pair_rows_with_text(run):
        containment_scores = [score for _, score in expected[row.doc_id]]
        assert (row.contaminated, row.n_items, row.containment) == (
            bool(containment_scores),
            len(containment_scores),
            max(containment_scores, default=0),
        )


def test_query_runs_from_cli(spark, odd_corpus, tmp_path):
    main(
        [
            "document_licences",
            "--data",
            odd_corpus,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        queries_sql.BASE_LICENCE_PHRASES,
        odd_corpus,
    )
