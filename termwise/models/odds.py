"""Logistic regression explanations: odds ratios per feature and feature contributions per student."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
)

from termwise.functions.codes import quoted
from termwise.operators.moments import compute_moments
from termwise.sources.scratch import create_literal_table

INTERCEPT = "intercept"


def coefficients(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float = 1.0
) -> dict[str, float]:
    """Fit a logistic regression and return its coefficients and ``intercept`` at full precision.

    Minimises the total log loss plus ``l2_penalty`` times half the sum of squared coefficients. The
    intercept is not regularised, and constant features get a coefficient of 0. Returns an empty dict
    unless both classes are present, since there is otherwise no optimum.
    """
    moments = compute_moments(df, [*feature_cols, label_col])
    if label_col not in moments or moments[label_col].std == 0:
        return {}
    positive_rate = moments[label_col].mean
    coefs = {
        **dict.fromkeys(feature_cols, 0.0),
        INTERCEPT: math.log(positive_rate / (1 - positive_rate)),
    }
    if non_constant_cols := [name for name in feature_cols if moments[name].std > 0]:
        vector = array_to_vector(
            array(*map(quoted, non_constant_cols)).cast("array<double>")
        )
        examples_df = df.select(
            vector.alias("features"), col(quoted(label_col)).alias("label")
        ).persist()
        try:
            coefs.update(
                zip(
                    [*non_constant_cols, INTERCEPT],
                    _fit_logistic_regression(examples_df, l2_penalty),
                    strict=True,
                )
            )
        finally:
            examples_df.unpersist()
    return coefs


def compute_odds_ratios(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float = 1.0
) -> DataFrame:
    """Return each feature's odds ratio per unit increase, and the odds of label 1 with all features at zero as ``intercept``."""
    ratios = [
        (name, math.exp(coef))
        for name, coef in coefficients(df, feature_cols, label_col, l2_penalty).items()
    ]
    return create_literal_table(
        df.sparkSession, ratios, "feature string, odds_ratio double"
    )


def get_lowest_contributions(
    train_df: DataFrame,
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n: int,
) -> DataFrame:
    """Explode each row into its ``n`` lowest contributions, adding ``feature``, its rank as ``place``, and ``score_1``.

    A contribution is the feature's coefficient times its deviation from the training mean, and ``odds_factor``
    is the resulting odds multiplier. The result is empty if :func:`coefficients` returns no coefficients.
    """
    coefs = coefficients(train_df, feature_cols, label_col)
    moments = compute_moments(train_df, feature_cols)
    if not coefs:
        df, feature_cols = df.limit(0), []
    weights = [coefs[name] for name in feature_cols]
    means = [moments[name].mean for name in feature_cols]
    baseline_margin = coefs.get(INTERCEPT, 0.0) + math.sumprod(weights, means)
    feature_stats = zip(feature_cols, weights, means, strict=True)
    contributions = array(
        *[
            struct(weight * (col(quoted(name)) - mean), lit(name))
            for name, weight, mean in feature_stats
        ]
    )
    ranked_df = df.withColumn(
        "_effects",
        sort_array(
            contributions.cast("array<struct<effect: double, feature: string>>")
        ),
    )
    margin = aggregate("_effects.effect", lit(baseline_margin), lambda acc, x: acc + x)
    scored_df = ranked_df.withColumn("score_1", 1 / (1 + exp(-margin)))
    exploded_df = scored_df.select(
        "*", posexplode(F.slice("_effects", 1, n)).alias("place", "_reason")
    )
    output_cols = {
        "place": col("place") + 1,
        "feature": col("_reason.feature"),
        "odds_factor": exp("_reason.effect"),
    }
    return exploded_df.withColumns(output_cols).drop("_effects", "_reason")


def _fit_logistic_regression(examples_df: DataFrame, l2_penalty: float) -> list[float]:
    """Fit the model in two stages and return the coefficients followed by the intercept.

    L-BFGS loses precision at the seventh digit for rare binary features, whereas iteratively reweighted least
    squares (IRLS) does not. IRLS scales its penalty by the total prediction variance, so an initial L-BFGS fit
    is needed to estimate that variance.
    """
    lbfgs = LogisticRegression(
        regParam=l2_penalty / examples_df.count(),
        standardization=False,
        tol=1e-14,
        maxIter=300,
    )
    probability = vector_to_array("probability")[1]
    total_variance = (
        lbfgs.fit(examples_df)
        .transform(examples_df)
        .agg(F.sum(probability * (1 - probability)))
        .first()[0]
    )
    irls = GeneralizedLinearRegression(
        family="binomial", regParam=l2_penalty / total_variance, tol=1e-11, maxIter=100
    )
    model = irls.fit(examples_df)
    return [*model.coefficients.toArray().tolist(), model.intercept]
