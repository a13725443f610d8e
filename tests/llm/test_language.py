"""Tests for language identification using synthetic languages."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from termwise.llm.language import LanguageModel, filter_by_language_score
from termwise.sources.scratch import create_literal_table
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "абвгде"}
TRAINING_SAMPLES = [
    (generate_text((lang, i), 8, letters), lang)
    for lang, letters in ALPHABETS.items()
    for i in range(8)
]


def compute_kernel_matrix(row_texts, column_texts):
    def extract_ngrams(text):
        padded = f"   {text.lower()}   "
        return {
            padded[start : start + size]
            for size in (1, 2, 3, 4)
            for start in range(len(text) + 3)
        }

    return np.array(
        [
            [
                len(a & b) / (len(a) * len(b)) ** 0.5
                for b in map(extract_ngrams, column_texts)
            ]
            for a in map(extract_ngrams, row_texts)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [(None, "aa"), ("123", "digits"), ("words", None)]
    return LanguageModel.fit(
        create_literal_table(
            spark, TRAINING_SAMPLES + invalid_samples, "text string, lang string"
        )
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    train_texts = [text for text, _ in TRAINING_SAMPLES]
    test_texts = [
        generate_text("new", 8, letters).upper() for letters in ALPHABETS.values()
    ]
    targets = np.equal.outer([lang for _, lang in TRAINING_SAMPLES], list(ALPHABETS))
    expected_scores = compute_kernel_matrix(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel_matrix(train_texts, train_texts)
        + 0.01 * np.eye(len(train_texts)),
        targets,
    )
    predictions = sorted(
        make_documents_df(spark, enumerate(test_texts))
        .select("doc_id", model.predict("text"))
        .collect()
    )
    assert (
        [prediction.lang for _, prediction in predictions]
        == list(model.languages)
        == list(ALPHABETS)
    )
    assert [prediction.score for _, prediction in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=0.03
    )


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(spark, model):
    valid_rows = [
        (1, generate_text(1, 30, "abcdef")),
        (1, generate_text(1, 30, "abcdef")),
        (None, generate_text(2, 50_000, "абвгде")),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *valid_rows,
            (2, None),
            (3, ""),
            (4, "12 !"),
            (5, generate_text(3, 30, "課程大学生活")),
        ],
    )
    assert_same_rows(
        filter_by_language_score(docs_df.withColumn("score", lit(0)), model),
        [(*row, 0) for row in valid_rows],
    )


def test_predicts_undetermined_when_trained_without_labels(spark):
    unlabelled_df = create_literal_table(
        spark, [("words", None)], "text string, lang string"
    )
    assert unlabelled_df.select(
        LanguageModel.fit(unlabelled_df).predict("text")
    ).first()[0] == ("und", 0.0)
