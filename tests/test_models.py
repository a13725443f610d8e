"""Tests for training and scoring, evaluated on held-out students against a NumPy logistic regression baseline."""

import json
import math
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from termwise import FALL, SPRING, Sources, Workspace
from termwise.models.backtest import backtest
from termwise.models.families import MODEL_FAMILIES, Candidate, sample_candidates
from termwise.models.odds import get_lowest_contributions, compute_odds_ratios
from termwise.models.preparation import (
    FeaturePreprocessor,
    PlacementScaler,
    ScaledPanel,
    build_college_index,
    input_columns,
)
from termwise.models.scoring import RetentionModel, load_latest_model, save_model
from termwise.models.training import (
    EmptyTrainingSetError,
    fit_model,
    build_training_sets,
)
from termwise.operators.sampling import with_stratified_fold, with_holdout_split
from termwise.plans import inputs, inputs_sql
from termwise.session import map_concurrently
from termwise.sources.scratch import create_literal_table
from tests.support import assert_same_rows, auc, fit_logistic, mark_query, query_duckdb

JOIN_KEYS = ["student_id", "start_term"]


@pytest.fixture(scope="module")
def spring(sample_dir):
    return query_duckdb(inputs_sql.PREPARED_SPRING_INPUTS, sample_dir)


@pytest.fixture(scope="module")
def spring_training(spring):
    return spring.query("start_term != '2023SP'")


@pytest.fixture(scope="module")
def fall_training(sample_dir):
    return query_duckdb(inputs_sql.PREPARED_FALL_INPUTS, sample_dir).query(
        "start_term != '2022FA'"
    )


@pytest.fixture(scope="module")
def messy_panel(spark, messy_dir):
    return ScaledPanel.build(Sources(spark, messy_dir), SPRING)


def join_with_inputs(result_df, inputs_pdf):
    """Join a result to the prepared inputs, asserting a one-to-one match on student, term and label."""
    joined_pdf = result_df.toPandas().merge(
        inputs_pdf, on=[*JOIN_KEYS, "retained"], validate="one_to_one"
    )
    assert len(joined_pdf) == len(inputs_pdf) == result_df.count()
    return joined_pdf


class TestPreparation:
    def test_placement_scaler_handles_constant_and_all_null_columns(self, spark):
        schema = "aleks double, sat_english double, sat_math double, act_composite double, cccrtw double"
        train_df = create_literal_table(
            spark,
            [(score, 0.1, None, None, None) for score in (10.0, 20.0, 30.0)],
            schema,
        )
        new_rows = [
            (30.0, None, None, None, None),
            (None, 2.1, None, None, None),
            (None, None, 500.0, None, None),
        ]
        scaled_df = PlacementScaler.fitted_to(train_df).transform(
            create_literal_table(spark, new_rows, schema)
        )
        assert_same_rows(
            scaled_df.select("max_placement_score"),
            [(math.sqrt(1.5),), (2.0,), (None,)],
        )

    def test_held_out_rows_do_not_leak_into_training_set(self, spark, messy_dir):
        df = ScaledPanel.build(Sources(spark, messy_dir), FALL).training_rows()
        is_train = col("start_term") != "2021FA"
        overrides = {
            "retained": 1 - col("retained"),
            "first_reg": lit(9_999),
            "home_college": lit("NEW"),
        }
        modified_df = df.withColumns(
            {
                name: when(is_train, col(name)).otherwise(expr)
                for name, expr in overrides.items()
            }
        )

        def collect_examples(source_df):
            examples_df = build_training_sets(source_df, FALL, [is_train, lit(True)])[
                0
            ].examples
            return [
                (row.label, *row.features.toArray().tolist())
                for row in examples_df.collect()
            ]

        before, after = map_concurrently(spark, collect_examples, [df, modified_df])
        assert_same_rows(after, before)
        assert np.mean([row[0] for row in before]) == 0.5

    def test_frequent_colleges_are_one_hot_encoded_in_index_order(self, spark):
        frequent_colleges = [f"C{i:02d}" for i in range(15)]
        rows = [
            (college,)
            for college in [*frequent_colleges * 100, "C07", "A STRAY REMARK", None]
        ]
        zeros = dict.fromkeys(input_columns(FALL), lit(0))
        df = create_literal_table(spark, rows, "home_college string").withColumns(zeros)
        preprocessor = FeaturePreprocessor.fitted_to(df, FALL)
        assert preprocessor == FeaturePreprocessor.fitted_to(
            df, FALL, build_college_index(df)
        )
        encoded = preprocessor.transform(df.distinct()).collect()
        indices = {
            row.home_college: row.features.toArray()[len(preprocessor.fills) :].argmax()
            for row in encoded
        }
        assert indices == {
            **{college: i for i, college in enumerate(frequent_colleges)},
            "A STRAY REMARK": 15,
            None: 7,
        }

    def test_split_and_folds_cover_all_training_rows(
        self, spark, sample_dir, spring_training
    ):
        splits = (
            inputs.train_test_split(spark, sample_dir)
            .toPandas()
            .merge(spring_training, validate="one_to_one")
        )
        assert len(splits) == len(spring_training)
        for _, group in splits.groupby("start_term"):
            assert abs(
                (group.side == "train").sum() - 0.7 * len(group)
            ) <= 2 * math.sqrt(len(group))
        fold_sizes = (
            join_with_inputs(
                inputs.stratified_folds(spark, sample_dir), spring_training
            )
            .groupby(["retained", "fold"])
            .size()
        )
        assert (
            len(fold_sizes) == 20
            and (fold_sizes.groupby("retained").agg(np.ptp) <= 1).all()
        )


class TestSavedModels:
    def test_every_family_reproduces_scores_after_reload_and_refit(
        self, spark, messy_panel, workspace
    ):
        def check_family(family):
            def collect_scores(model):
                return (
                    model.score(messy_panel.current_features())
                    .select(*JOIN_KEYS, "score_0", "score_1")
                    .collect()
                )

            train_df = messy_panel.training_rows()
            model = fit_model(train_df, messy_panel.scaler, SPRING, Candidate(family))
            model.save(workspace.folder / family)
            expected = collect_scores(model)
            assert all(
                0 <= row.score_1 <= 1 and row.score_0 == pytest.approx(1 - row.score_1)
                for row in expected
            )
            assert_same_rows(
                collect_scores(RetentionModel.load(workspace.folder / family)), expected
            )
            refitted = fit_model(
                train_df.repartition(5), messy_panel.scaler, SPRING, Candidate(family)
            )
            assert_same_rows(collect_scores(refitted), expected)

        map_concurrently(spark, check_family, MODEL_FAMILIES)

    def test_load_latest_model_ignores_incomplete_and_future_models(
        self, spark, messy_panel, workspace
    ):
        def shift_run_date(days):
            return Workspace(
                spark, workspace.folder.path, workspace.run_date + timedelta(days)
            )

        saved = save_model(
            fit_model(messy_panel.training_rows(), messy_panel.scaler, SPRING),
            workspace,
            SPRING,
        )
        (shift_run_date(1).dated("models", "2023SP") / "commit=1" / "unfinished").write(
            ""
        )
        assert load_latest_model(shift_run_date(-1), SPRING) is None
        assert load_latest_model(shift_run_date(2), SPRING).preparer == saved.preparer
        assert load_latest_model(workspace, SPRING.with_terms(["2021SP"])) is None
        with pytest.raises(ValueError, match="hindsight=True"):
            load_latest_model(workspace, SPRING.without_hindsight())

    def test_fit_model_accepts_single_class_and_rejects_empty_training_set(
        self, spark, messy_panel
    ):
        not_retained_df = messy_panel.training_rows().where("retained = 0")

        def get_max_score(family):
            model = fit_model(
                not_retained_df, messy_panel.scaler, SPRING, Candidate(family)
            )
            return (
                model.score(messy_panel.current_features())
                .agg(F.max("score_1"))
                .first()[0]
            )

        assert max(map_concurrently(spark, get_max_score, MODEL_FAMILIES)) < 0.5
        with pytest.raises(EmptyTrainingSetError):
            fit_model(not_retained_df.where("retained = 1"), messy_panel.scaler, SPRING)


class TestSelection:
    def test_sampled_hyperparameters_are_distinct_and_deterministic(self):
        sampled = [
            candidate.settings_json for candidate in sample_candidates("logistic", 10)
        ]
        assert len(set(sampled)) == 10
        assert sampled == [
            candidate.settings_json for candidate in sample_candidates("logistic", 10)
        ]


class TestScoring:

    def test_backtest_scores_are_null_without_prior_terms(self, messy_panel):
        scores = backtest(
            messy_panel.features.where("start_term != '2020SP'"), SPRING
        ).toPandas()
        assert (scores.score_1.isna() == (scores.start_term == "2021SP")).all()


class TestInspection:

    def test_odds_ratios_handle_constant_features_and_perfect_separation(self, spark):
        values = np.array([[1.0, 50.0], [1.0, 60.0], [1.0, -40.0]])
        df = create_literal_table(
            spark,
            zip(*values.T, [1, 1, 0], strict=True),
            "constant double, x double, y int",
        )
        actual = dict(compute_odds_ratios(df, ["constant", "x"], "y").collect())
        assert list(actual.values()) == pytest.approx(
            [1, *np.exp(fit_logistic(values, np.array([1, 1, 0])))[1:]]
        )
        assert compute_odds_ratios(df.where("y = 1"), ["x"], "y").isEmpty()

    def test_feature_contributions_are_empty_for_single_class(self, spark):
        df = create_literal_table(spark, [(1.0, 1), (2.0, 1)], "x double, y int")
        assert (
            get_lowest_contributions(df, df, ["x"], "y", 3)
            .select("place", "feature", "odds_factor", "score_1")
            .isEmpty()
        )
