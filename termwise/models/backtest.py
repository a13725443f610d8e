"""Walk-forward backtesting of the yearly training and scoring run on completed terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import LABEL
from termwise.models.families import Candidate
from termwise.models.preparation import PlacementScaler, filter_by_terms
from termwise.models.training import fit_model
from termwise.seasons import Season
from termwise.session import map_concurrently


def backtest(
    features_df: DataFrame, season: Season, candidate: Candidate | None = None
) -> DataFrame:
    """Score each term after the first, fitting the model and its preprocessing on earlier terms only.

    ``features_df`` is a materialized feature table. ``train_rows`` is the training set size of each row's
    model, and ``score_1`` is null when there are no training rows.
    """
    terms = sorted(season.terms)
    if len(terms) < 2:
        raise ValueError("a backtest needs at least two terms")
    row_counts = dict(features_df.groupBy("start_term").count().collect())

    def backtest_term(term_index: int) -> DataFrame:
        train_df = filter_by_terms(features_df, terms[:term_index])
        test_df = filter_by_terms(features_df, [terms[term_index]])
        train_rows = sum(row_counts.get(term, 0) for term in terms[:term_index])
        if train_rows:
            scaler = PlacementScaler.fitted_to(train_df)
            scored_df = fit_model(
                scaler.transform(train_df), scaler, season, candidate
            ).score(test_df)
        else:
            scored_df = test_df.withColumn("score_1", lit(None).cast("double"))
        return scored_df.select(
            *KEY_COLUMNS,
            LABEL,
            lit(train_rows).cast("long").alias("train_rows"),
            "score_1",
        )

    return reduce(
        DataFrame.union,
        map_concurrently(features_df.sparkSession, backtest_term, range(1, len(terms))),
    )
