"""Tests for the label model on simulated labeling functions, and for the toxicity classifier on synthetic insults."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from termwise.llm.label_model import LabelModel
from termwise.llm.toxicity import ToxicityModel
from termwise.llm.toxicity_voters import (
    lowercase_text,
    mine_labeling_functions,
    find_matching_terms,
    extract_terms,
)
from termwise.session import run_concurrently
from termwise.sources.scratch import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(6)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.5, 0.6, 0.4, 0.05], [0.02, 0.05, 0.2, 0.01, 0.4]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)
    votes, lf_polarities = np.column_stack([votes, votes[:, 2]]), np.array(
        [1, 1, 1, 1, 0, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), lf_polarities
    )

    accuracies = [
        (true_labels[votes[:, lf_index] == 1] == lf_polarities[lf_index]).mean()
        for lf_index in range(6)
    ]
    assert (model.prevalence, *model.accuracies) == pytest.approx(
        (0.2, *accuracies), abs=0.03
    )
    assert (
        model.correlations[2, 5] == pytest.approx(1)
        and abs(model.correlations[0, 1]) < 0.05
    )
    correlated_votes = np.array([[0, 0, 1, 0, 0, 1]])
    assert model.posterior(correlated_votes)[0] == pytest.approx(
        true_labels[(votes == correlated_votes).all(axis=1)].mean(), abs=0.03
    )


def test_classifier_learns_out_of_lexicon_word_from_weak_or_gold_labels(spark):
    insults = [
        ", ".join(words)
        for words in combinations(["idiot", "loser", "trash", "bastard", "shut up"], 3)
    ]
    clean_texts = [generate_text(i, 12) for i in range(300)]

    def fit_and_score(toxic_texts, labels_df):
        train_df = make_documents_df(
            spark,
            [
                *enumerate([*toxic_texts, *clean_texts]),
                (None, None),
                (0, toxic_texts[0]),
            ],
        )
        model = ToxicityModel.fit(
            train_df.withColumns({"label": lit("own"), "terms": lit(0)}), labels_df
        )
        test_df = make_documents_df(
            spark, enumerate(["What a GRONK!", generate_text("new"), "", None])
        )
        return [
            score
            for _, score in sorted(
                test_df.select("doc_id", model.score("text")).collect()
            )
        ]

    texts_with_insults = [
        f"{generate_text(-i, 12)} gronk {insults[i % len(insults)]}"
        for i in range(1, 81)
    ]
    texts_without_insults = [f"{generate_text(-i, 12)} gronk" for i in range(1, 41)]
    labels = [
        *[(doc_id, int(doc_id < 40)) for doc_id in range(0, 340, 2)],
        (1, None),
        (3, 0),
        (3, 1),
        (None, 1),
    ]
    labels = create_literal_table(spark, labels, "doc_id long, label int")
    weak_label_scores, gold_label_scores = run_concurrently(
        spark,
        lambda: fit_and_score(texts_with_insults, None),
        lambda: fit_and_score(texts_without_insults, labels),
    )
    for scores in (weak_label_scores, gold_label_scores):
        assert scores[0] > 0.5 and max(scores[1:]) < 0.1


def test_term_search_matches_full_extraction_filtered_by_lexicon(spark):
    lexicon = [
        "so",
        "abc-",
        "abc",
        "abca",
        "bcabcabc-",
        "cabcabcabca",
        "é",
        "課程",
        "a.c",
        "x)",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ABC1abca_cabc, éabc bcabcabca cabcabcabca",
        *[generate_text(seed, 300, "abc") for seed in range(20)],
    ]
    text_col = lowercase_text("text")
    terms_df = make_documents_df(spark, enumerate(texts)).select(
        extract_terms(text_col),
        find_matching_terms(text_col, lexicon),
        find_matching_terms(text_col, []),
    )
    for all_terms, matches, empty_lexicon_matches in terms_df.collect():
        assert (
            sorted(matches) == sorted({*all_terms} & {*lexicon})
            and empty_lexicon_matches == []
        )


def test_mining_finds_shared_stem_of_rare_words_and_ignores_duplicated_text(spark):
    shared_stem_texts = [
        f"{generate_text(-seed, 12)} gronk{generate_text(seed, 3).replace(' ', ' gronk')}"
        for seed in range(1, 16)
    ]
    duplicated_text = f"zzyzx{generate_text('rant', 60).replace(' ', ' zzyzx')}"
    rows = [
        *[(text, 1) for text in [*shared_stem_texts, *[duplicated_text] * 50]],
        *[(generate_text(seed, 12), 0) for seed in range(200)],
        ("", 1),
    ]
    labeling_functions = mine_labeling_functions(
        create_literal_table(spark, rows, "text string, label int")
    )
    lf_name_by_term = {
        term: lf.name for lf in labeling_functions for term in lf.terms.split()
    }
    assert lf_name_by_term["gronk-"] == "sure_stems" and all(
        term.startswith("gro") for term in lf_name_by_term
    )
