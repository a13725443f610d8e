"""Evaluation metrics that compare scores with observed outcomes.

All metrics are derived from counts of retained and non-retained students per group and distinct
score. Building the counts takes a single scan of the input, and the metrics are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from termwise.functions.codes import quoted
from termwise.functions.scores import (
    DECISION_THRESHOLD,
    predicted_label,
    right_closed_bin,
)
from termwise.operators.ranking import with_running_totals
from termwise.operators.skew import join_group_summary
from termwise.sources.scratch import materialize

# The typical retention rate, used as the baseline forecast that a model must outperform.
BASELINE_RETENTION_RATE = 0.61

# Aggregates over a group's score counts. Retained is the positive class.
_SUMS = {
    "students": "sum(positives + negatives)",
    "tp": "sum(positives * label)",
    "fp": "sum(negatives * label)",
    "fn": "sum(positives * (1 - label))",
    "tn": "sum(negatives * (1 - label))",
    "mean_score": "sum(score * (positives + negatives)) / sum(positives + negatives)",
    "brier": "sum(positives * pow(1 - score, 2) + negatives * pow(score, 2)) / sum(positives + negatives)",
}
_AUC = "try_divide(sum(positives * (negatives_before + negatives / 2)), 1D * sum(positives) * sum(negatives))"

# Multiply counts as doubles to avoid integer overflow.
_CONFUSION_DETERMINANT = "(1D * tp * tn - 1D * fp * fn)"
_DERIVED_METRICS = {
    "positives": "tp + fn",
    "negatives": "fp + tn",
    "retained_rate": "(tp + fn) / students",
    "accuracy": "(tp + tn) / students",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2D * tp, 2D * tp + fp + fn)",
    "kappa": f"try_divide(2 * {_CONFUSION_DETERMINANT}, 1D * (tp + fp) * (fp + tn) + 1D * (tp + fn) * (fn + tn))",
    "mcc": f"try_divide({_CONFUSION_DETERMINANT}, sqrt(1D * (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))",
}


@dataclass(frozen=True)
class Tally:
    """Student counts per group and distinct ``score``, split into ``positives`` (retained) and ``negatives``."""

    counts: DataFrame
    by: tuple[str, ...]
    is_stored: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        score_col: str = "score_1",
        outcome_col: str = "retained",
    ) -> Tally:
        """Count the rows that have a score in [0, 1] and a binary outcome, grouped by at least one column."""
        if not by:
            raise ValueError("name at least one column to group by, such as the term")
        valid_df = df.filter(col(score_col).isNotNull() & col(outcome_col).isNotNull())
        counts_df = valid_df.groupBy(*by, col(score_col).alias("score")).agg(
            F.sum(outcome_col).alias("positives"),
            F.sum(1 - col(outcome_col)).alias("negatives"),
        )
        return cls(counts_df, tuple(by))

    def stored(self) -> Tally:
        """Materialize the counts, if needed, so that several reports can reuse them."""
        return (
            self
            if self.is_stored
            else Tally(materialize(self.counts), self.by, is_stored=True)
        )

    def metrics(
        self,
        auc: bool = True,
        usual_rate: float | Column = BASELINE_RETENTION_RATE,
        threshold: float = DECISION_THRESHOLD,
    ) -> DataFrame:
        """Return one row per group with confusion counts, derived metrics and Brier scores.

        A ratio with a zero denominator is null. ``brier_reference`` is the Brier score of a constant
        ``usual_rate`` forecast. ``auc`` gives ties half credit; disabling it avoids a sort.
        """
        counts_df = self._running(["negatives"]) if auc else self.counts
        aggs = {**_SUMS, "auc": _AUC} if auc else _SUMS
        labelled_df = counts_df.withColumn(
            "label", predicted_label(col("score"), threshold)
        )
        totals_df = labelled_df.groupBy(*self.by).agg(
            *[expr(f"{sql} AS {name}") for name, sql in aggs.items()]
        )
        metrics_df = totals_df.selectExpr(
            "*", *[f"{sql} AS {quoted(name)}" for name, sql in _DERIVED_METRICS.items()]
        )
        brier_ref = (
            col("positives") * (1 - usual_rate) ** 2 + col("negatives") * usual_rate**2
        ) / col("students")
        return metrics_df.withColumns(
            {
                "brier_reference": brier_ref,
                "brier_skill": 1 - try_divide("brier", brier_ref),
            }
        )

    def confusion_matrix(self, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Return two rows per group, one per actual outcome, with student counts by predicted outcome."""
        return self.metrics(auc=False, threshold=threshold).selectExpr(
            *map(quoted, self.by),
            "stack(2, 0, tn, fp, 1, fn, tp) AS (retained, predicted_0, predicted_1)",
        )

    def threshold_curves(self) -> DataFrame:
        """Return ROC and precision-recall points, predicting 1 at or above each distinct score."""
        cumulative_df = self._running(["positives", "negatives"]).selectExpr(
            "*",
            "positives_total - positives_before AS tp",
            "negatives_total - negatives_before AS fp",
        )
        return cumulative_df.selectExpr(
            *map(quoted, self.by),
            "score AS threshold",
            "tp",
            "fp",
            "try_divide(tp, positives_total) AS recall",
            "try_divide(fp, negatives_total) AS false_positive_rate",
            "try_divide(tp, tp + fp) AS `precision`",
        )

    def calibration(
        self,
        num_bins: int = 10,
        observed_range: bool = False,
        lowest_edge: bool = False,
        confusion: bool = False,
    ) -> DataFrame:
        """Compare predicted and observed retention rates in equal-width bins, where ``lo < score <= hi``.

        Args:
            num_bins: The number of bins, indexed from 1. Empty bins are included with null means.
            observed_range: Bin over each group's minimum to maximum score instead of 0 to 1.
            lowest_edge: Report scores at the lower bound, which fall outside every bin, as bin 0.
            confusion: Add each bin's ``tp``, ``fp``, ``fn`` and ``tn``.
        """
        if observed_range:
            counts_df = self.stored().counts
            bounds_df = counts_df.groupBy(*self.by).agg(
                F.min("score").alias("low"), F.max("score").alias("high")
            )
            bounded_df = join_group_summary(counts_df, bounds_df, self.by)
        else:
            bounded_df = self.counts.withColumns({"low": lit(0.0), "high": lit(1.0)})
        score = col("score")
        low = col("low")
        high = col("high")
        student_count = col("positives") + col("negatives")
        binned_df = bounded_df.groupBy(
            *self.by,
            "low",
            "high",
            right_closed_bin(score, low, high, num_bins).alias("bin"),
        ).agg(
            struct(
                F.sum(student_count).alias("students"),
                F.sum("positives").alias("retained"),
                F.sum(student_count * predicted_label(score)).alias("predicted"),
                F.sum(col("positives") * predicted_label(score)).alias("hits"),
                F.sum(student_count * score).alias("scores"),
            ).alias("sums")
        )
        per_group_df = binned_df.groupBy(*self.by, "low", "high").agg(
            expr("map_from_entries(collect_list(struct(bin, sums))) AS sums")
        )
        all_bins_df = per_group_df.withColumn(
            "bin", explode(sequence(lit(0 if lowest_edge else 1), lit(num_bins)))
        )

        def bin_edge(index: Column) -> Column:
            return when(index >= num_bins, high).otherwise(
                low + greatest(index, lit(0)) * (high - low) / num_bins
            )

        calibration_df = all_bins_df.select(
            *self.by,
            "bin",
            bin_edge(col("bin") - 1).alias("lo"),
            bin_edge(col("bin")).alias("hi"),
            expr("coalesce(sums[bin].students, 0) AS students"),
            expr("coalesce(sums[bin].retained, 0) AS retained_count"),
            expr("coalesce(sums[bin].predicted, 0) AS predicted_count"),
            expr("sums[bin].scores / sums[bin].students AS mean_score"),
            expr("sums[bin].retained / sums[bin].students AS retained_rate"),
            expr("coalesce(sums[bin].hits, 0) AS tp"),
        )
        if not confusion:
            return calibration_df.drop("tp")
        return calibration_df.selectExpr(
            "*", "predicted_count - tp AS fp", "retained_count - tp AS fn"
        ).withColumn("tn", expr("students - tp - fp - fn"))

    def _running(self, measures: list[str]) -> DataFrame:
        return with_running_totals(self.counts, self.by, ["score"], measures)
