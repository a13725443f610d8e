"""Toxicity scoring with weak supervision (Ratner et al., 2017).

Labeling functions (LFs) vote on every document. A generative label model estimates their accuracy and redundancy
from their agreement, and converts each document's votes into a probability. A logistic regression on words,
stems, votes and length is trained on these soft labels, so it can generalise to words outside the LF lexicons.
Gold labels are optional. They are used to mine additional LFs and to anchor the label model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    avg,
    broadcast,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    from_json,
    getbit,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    split,
)

from termwise.llm.columns import let
from termwise.llm.label_model import LabelModel
from termwise.llm.tables import bounded_sample, stored
from termwise.llm.toxicity_voters import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    get_lexicon_terms,
    lowercase_text,
    mine_labeling_functions,
    wilson_lower_bound,
    find_matching_terms,
    extract_terms,
    compute_vote_bitmask,
)
from termwise.operators.skew import shuffle_partitions
from termwise.sources.scratch import create_literal_table

# Limits the number of distinct vote patterns, whose counts the label model holds in memory.
MAX_LABELING_FUNCTIONS = 20
FIT_TASKS = 2
# Longer texts are more likely to contain spurious matches. These byte thresholds let the classifier adjust for that.
LENGTH_THRESHOLDS = [1 << power for power in range(8, 18)]
LENGTH_FEATURE_NAMES = [f"length:{length}" for length in LENGTH_THRESHOLDS]


@dataclass(frozen=True)
class ToxicityModel:
    """Labeling functions, their ``label_model``, and the classifier's ``intercept`` and non-zero ``weights`` by feature."""

    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame | None = None,
        lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        max_examples: int = 15_000,
        max_terms: int = 2_000,
        l1_penalty: float = 1.0,
    ) -> ToxicityModel:
        """Fit the model on full texts, counting votes over all documents.

        Null texts are treated as empty. Null labels, conflicting labels and labels of unknown documents
        are ignored. If there are no documents, the model falls back to each labeling function's prior.

        Args:
            documents_df: ``doc_id`` and ``text``. Rows are not deduplicated.
            labels_df: ``doc_id`` and ``label``, 1 for toxic and 0 for clean.
            lfs: The predefined labeling functions, which need no labels.
            max_examples: The maximum number of labeled documents, and of other documents, to train on, sampled by hash.
            max_terms: The maximum number of term features, chosen from terms whose Wilson lower bound more than
                doubles the odds of toxicity.
            l1_penalty: The L1 penalty on a weight, in units of one document's log loss.
        """
        spark = documents_df.sparkSession
        texts_df = documents_df.select("doc_id", lowercase_text("text").alias("text"))
        if labels_df is None:
            labels_df = create_literal_table(spark, [], "doc_id long, label int")
        mean_labels_df = (
            labels_df.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        gold_df = stored(
            bounded_sample(
                mean_labels_df.filter("label IN (0, 1)"), ["doc_id"], max_examples
            )
        )
        sample_ids_df = bounded_sample(
            documents_df.select("doc_id"), ["doc_id"], max_examples
        ).union(gold_df.select("doc_id"))
        texts_df = texts_df.join(broadcast(gold_df), "doc_id", "left")
        sample_df = texts_df.join(broadcast(sample_ids_df), "doc_id", "left_semi")
        sample_df = stored(
            sample_df.repartition(shuffle_partitions(sample_df), "doc_id")
        )

        lfs = (
            *lfs,
            *mine_labeling_functions(sample_df.filter(col("label").isNotNull())),
        )
        if len(lfs) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"{len(lfs)} voters, mined ones included, are more than {MAX_LABELING_FUNCTIONS}"
            )
        vote_bitmask = let(
            col("text"), lambda text: compute_vote_bitmask(text, lfs)
        ).alias("votes")
        pattern_counts = (
            texts_df.groupBy(vote_bitmask, "label")
            .count()
            .toArrow()
            .sort_by("label")
            .sort_by("votes")
        )
        patterns, gold_labels, counts = (
            column.to_numpy() for column in pattern_counts.columns
        )
        lf_labels = np.array([lf.votes_for for lf in lfs])
        label_model = LabelModel.fit(
            _unpack_votes(patterns, lfs), counts, gold_labels, lf_labels
        )
        examples_df = stored(_build_soft_labels(sample_df, lfs, label_model, patterns))
        return cls(
            lfs, label_model, *_fit_classifier(examples_df, lfs, max_terms, l1_penalty)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored as having no features."""
        feature_names = split(lit(" ".join(self.weights)), " ")
        coefficients = from_json(
            lit(str(list(self.weights.values()) or [0.0])), "array<double>"
        )
        weights = map_from_arrays(feature_names, coefficients)
        vocabulary = sorted(
            {*self.weights, *get_lexicon_terms(self.voters)}
            - {*_vote_feature_names(self.voters), *LENGTH_FEATURE_NAMES}
        )

        def extract_features(lower_text: Column) -> Column:
            def build_from_terms(terms: Column) -> Column:
                return _build_features(
                    lower_text,
                    terms,
                    compute_vote_bitmask(lower_text, self.voters, terms),
                    self.voters,
                )

            return let(find_matching_terms(lower_text, vocabulary), build_from_terms)

        active_features = array_intersect(
            feature_names, let(lowercase_text(text), extract_features)
        )
        return 1 / (
            1
            + exp(
                -aggregate(
                    active_features,
                    lit(self.intercept),
                    lambda acc, name: acc + weights[name],
                )
            )
        )


def _unpack_votes(patterns: np.ndarray, lfs: Sequence[LabelingFunction]) -> np.ndarray:
    return patterns[:, None] >> np.arange(len(lfs)) & 1


def _vote_feature_names(lfs: Sequence[LabelingFunction]) -> list[str]:
    return [f"vote:{index}" for index in range(len(lfs))]


def _build_features(
    text: Column, terms: Column, votes: Column, lfs: Sequence[LabelingFunction]
) -> Column:
    """Concatenate the terms with the feature names of the votes cast and of the length thresholds reached."""
    vote_features = let(
        votes,
        lambda bits: F.filter(
            lit(_vote_feature_names(lfs)), lambda _, bit: getbit(bits, bit) == 1
        ),
    )
    length_features = F.filter(
        lit(LENGTH_FEATURE_NAMES),
        lambda _, i: octet_length(text) >= lit(LENGTH_THRESHOLDS)[i],
    )
    return concat(terms, vote_features, length_features)


def _build_soft_labels(
    sample_df: DataFrame,
    lfs: Sequence[LabelingFunction],
    model: LabelModel,
    patterns: np.ndarray,
) -> DataFrame:
    """Return each example's ``text``, ``votes`` and ``target``, which is its gold label or else its posterior.

    Synthetic examples with no votes and with each single vote are added so that the classifier sees every
    labeling function. Posteriors depend only on the votes, so votes are masked in about half of the unlabeled
    examples to force the classifier to learn from their words.
    """
    spark = sample_df.sparkSession
    synthetic_patterns = [0, *(1 << bit for bit in range(len(lfs)))]
    patterns = np.union1d(patterns, synthetic_patterns)
    posteriors = zip(
        patterns.tolist(),
        model.posterior(_unpack_votes(patterns, lfs)).tolist(),
        strict=True,
    )
    synthetic_df = create_literal_table(
        spark, [(votes, "") for votes in synthetic_patterns], "votes int, text string"
    )
    votes_df = sample_df.select(
        "text", "label", compute_vote_bitmask(col("text"), lfs).alias("votes")
    )
    examples_df = votes_df.unionByName(synthetic_df, allowMissingColumns=True).join(
        broadcast(
            create_literal_table(spark, posteriors, "votes int, posterior double")
        ),
        "votes",
        "left",
    )
    return examples_df.selectExpr(
        "text",
        "IF(label IS NULL AND text != '' AND xxhash64(text) < 0, 0, votes) AS votes",
        "coalesce(label, posterior) AS target",
    )


def _fit_classifier(
    examples_df: DataFrame,
    lfs: Sequence[LabelingFunction],
    max_terms: int,
    l1_penalty: float,
) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression on soft labels: each example becomes a toxic and a clean row, weighted by ``target``."""
    text, (num_examples, base_rate) = (
        col("text"),
        examples_df.agg(count("*"), avg("target")).first(),
    )
    by_term = examples_df.select(
        explode(extract_terms(text)).alias("term"), "target"
    ).groupBy("term")
    toxic_rates_df = by_term.agg(
        F.round(wilson_lower_bound(F.sum("target"), count("*")), 6).alias("share")
    )
    candidates_df = toxic_rates_df.filter(
        col("share") > 2 * base_rate / (1 + base_rate)
    )
    top_terms = [
        row.term for row in candidates_df.orderBy(desc("share"), "term").take(max_terms)
    ]
    vocabulary = sorted([*top_terms, *_vote_feature_names(lfs), *LENGTH_FEATURE_NAMES])

    feature_names = _build_features(
        text, find_matching_terms(text, top_terms), col("votes"), lfs
    )
    features_df = stored(examples_df.select(feature_names.alias("names"), "target"))
    vectors_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "names", "features"
    ).transform(features_df)
    weighted_labels = posexplode(array(1 - col("target"), "target")).alias(
        "label", "weight"
    )
    train_df = (
        vectors_df.select("features", weighted_labels)
        .filter("weight > 0")
        .coalesce(FIT_TASKS)
    )
    params = {
        "regParam": l1_penalty / num_examples,
        "elasticNetParam": 1.0,
        "standardization": False,
        "tol": 1e-5,
    }
    model = LogisticRegression(weightCol="weight", **params).fit(train_df)
    weights = zip(vocabulary, model.coefficients.toArray().tolist(), strict=True)
    return model.intercept, {name: weight for name, weight in weights if weight}
