"""PII detection and redaction with gradient-boosted candidate scoring, using only DataFrame operations.

Generators produce overlapping candidate spans. Those that pass a base rule (a well-formed email or IPv4 address,
a Luhn-valid card number, an international phone number) are always accepted. Boosted trees score the rest on
format and context, and each PII type has a threshold calibrated on held-out examples. The trees are trained with
Spark ML and compiled into one column expression, so texts are neither shuffled nor sent to Python workers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import median_low
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from termwise.llm.columns import let, named_struct, exclusive_scan
from termwise.llm.pii_candidates import PII_TYPES, candidates, features
from termwise.llm.tables import bounded_sample, stored
from termwise.sources.scratch import enable_checkpoints

# Minimum intersection over union (IoU) with an annotated span for a candidate to be labelled positive.
MIN_OVERLAP = 0.8
CALIBRATION_FOLDS = 4


class Split(NamedTuple):
    """An internal decision tree node. Leaves are floats holding their contribution to the log-odds."""

    feature: int
    threshold: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class PiiDetector:
    """A PII detector with gradient-boosted ``trees`` and a probability threshold for each of ``PII_TYPES``."""

    trees: tuple[Split | float, ...] = ()
    thresholds: tuple[float, ...] = (1.0,) * len(PII_TYPES)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 50_000,
        num_trees: int = 20,
        max_depth: int = 5,
        false_negative_cost: float = 3.0,
    ) -> PiiDetector:
        """Fit the detector on annotated texts. If there are no training candidates, only the base rules apply.

        Args:
            labelled_df: ``text`` and ``spans``, an array with the ``start`` and ``end`` of all PII in the text.
                Null texts and null span arrays are treated as empty.
            max_examples: Maximum number of texts, sampled by hash. A quarter of them are
                held out from training to calibrate the thresholds.
            num_trees: Number of boosted trees.
            max_depth: Maximum depth of each tree.
            false_negative_cost: Cost of a missed span relative to an unnecessary redaction.
        """
        candidate = explode(candidates("text")).alias("one")
        sample_df = bounded_sample(labelled_df, ["text"], max_examples)
        candidates_df = sample_df.select(
            "spans", xxhash64("text").alias("draw"), candidate
        ).filter("NOT one.is_base")
        start, end = col("one.start"), col("one.end")

        def meets_min_overlap(span: Column) -> Column:
            extent = greatest(end, span["end"]) - least(start, span["start"])
            return (
                least(end, span["end"]) - greatest(start, span["start"])
                >= MIN_OVERLAP * extent
            )

        label = (
            coalesce(exists("spans", meets_min_overlap), lit(False))
            .cast("int")
            .alias("label")
        )
        features_df = stored(
            candidates_df.select(
                "draw", "one.kind", label, features(col("one")).alias("measures")
            )
        )
        is_holdout = pmod("draw", CALIBRATION_FOLDS) == 0
        train_df = features_df.filter(~is_holdout).select(
            "label", array_to_vector(col("measures")).alias("features")
        )
        if train_df.isEmpty():
            return cls()
        enable_checkpoints(labelled_df.sparkSession)
        classifier = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.4,
            minInstancesPerNode=5,
            seed=0,
        )
        model = classifier.fit(train_df)
        # Spark's GBT margin is half the log-odds, so double the tree weights.
        trees = zip(model.trees, model.treeWeights, strict=True)
        detector = cls(
            tuple(
                _parse_tree(iter(tree.toDebugString.splitlines()[1:]), 2 * weight)
                for tree, weight in trees
            )
        )
        return replace(
            detector,
            thresholds=detector._calibrate(
                features_df.filter(is_holdout), false_negative_cost
            ),
        )

    def probability(self, feature_values: Column) -> Column:
        """Return the predicted probability that a candidate is PII, given its ``features`` array."""

        def compute_log_odds(values: Column) -> Column:
            def compile_node(node: Split | float) -> Column | float:
                if not isinstance(node, Split):
                    return node
                return when(
                    values[node.feature] <= node.threshold, compile_node(node.at_most)
                ).otherwise(compile_node(node.above))

            return sum(map(compile_node, self.trees), lit(0.0))

        return 1 / (1 + exp(-let(feature_values, compute_log_odds)))

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in the full text, sorted by start and then ``PII_TYPES`` order; empty for null.

        Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive) and ``is_base``. Base-rule
        spans are always kept, even if they overlap. Other spans are dropped if contained in an accepted span.
        """

        def is_accepted(candidate: Column) -> Column:
            meets_threshold = (
                self.probability(features(candidate))
                >= lit(list(self.thresholds))[candidate["kind"]]
            )
            return when(candidate["is_base"], True).otherwise(meets_threshold)

        def add_sort_key(candidate: Column) -> Column:
            span = named_struct(
                {name: candidate[name] for name in ("start", "kind", "end", "is_base")}
            )
            # For identical offsets, prefer a base-rule span, then the last-listed (more specific) PII type.
            sort_key = struct(
                candidate["start"],
                -candidate["end"],
                ~candidate["is_base"],
                -candidate["kind"],
            )
            return named_struct({"rank": sort_key, "span": span})

        def drop_nested_spans(spans: Column) -> Column:
            return let(
                _max_preceding_end(spans),
                lambda prev_ends: F.filter(
                    spans, lambda span, i: span.is_base | (span.end > prev_ends[i])
                ),
            )

        accepted = sort_array(
            transform(F.filter(candidates(text), is_accepted), add_sort_key)
        )
        filtered_spans = sort_array(let(accepted["span"], drop_nested_spans))
        return transform(
            filtered_spans,
            lambda span: span.withField("kind", lit(list(PII_TYPES))[span["kind"]]),
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its type, such as ``<EMAIL>``. Null stays null.

        Overlapping spans are merged into one placeholder, which uses the first span's type.
        """
        text = col(text) if isinstance(text, str) else text

        def mask_spans(spans: Column, characters: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return array_join(F.slice(characters, start + 1, end - start), "")

            def render_segment(span: Column, prev_end: Column) -> Column:
                placeholder = format_string("<%s>", upper(span["kind"]))
                return when(
                    span["start"] >= prev_end,
                    concat(slice_text(prev_end, span["start"]), placeholder),
                )

            trailing_text = slice_text(array_max(spans["end"]), size(characters))
            return concat(
                array_join(
                    zip_with(spans, _max_preceding_end(spans), render_segment), ""
                ),
                trailing_text,
            )

        def apply_redactions(spans: Column) -> Column:
            return when(size(spans) == 0, text).otherwise(
                let(split(text, ""), lambda characters: mask_spans(spans, characters))
            )

        return let(self.spans(text), apply_redactions)

    def _calibrate(
        self, holdout_df: DataFrame, false_negative_cost: float
    ) -> tuple[float, ...]:
        """Return each PII type's lowest-cost threshold, searching in 1% steps and taking the median of ties."""
        percent = floor(100 * self.probability(col("measures"))).alias("percent")
        counts = holdout_df.groupBy("kind", "label", percent).count().collect()

        def compute_cost(kind: int, threshold: int) -> float:
            misclassified = [
                row
                for row in counts
                if row.kind == kind and (row.percent >= threshold) != row.label
            ]
            return sum(
                row["count"] * (false_negative_cost if row.label else 1)
                for row in misclassified
            )

        def find_best_threshold(kind: int) -> float:
            costs = {
                threshold: compute_cost(kind, threshold) for threshold in range(1, 100)
            }
            return (
                median_low(
                    threshold
                    for threshold in costs
                    if costs[threshold] == min(costs.values())
                )
                / 100
            )

        return tuple(map(find_best_threshold, range(len(PII_TYPES))))


def _max_preceding_end(spans: Column) -> Column:
    """For each span, return the maximum end offset of the preceding spans."""
    return exclusive_scan(spans["end"], lambda acc, x: greatest(acc, x))


def _parse_tree(lines: Iterator[str], weight: float) -> Split | float:
    """Parse a tree from Spark ML's debug string, which lists "If", the left branch, "Else" and the right branch."""
    line = next(lines)
    if not (condition := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return weight * float(line.rpartition(" ")[2])
    left = _parse_tree(lines, weight)
    next(lines)
    right = _parse_tree(lines, weight)
    return (
        left
        if left == right
        else Split(int(condition[1]), float(condition[2]), left, right)
    )
