"""Weighted source mixing by capped water-filling, using only DataFrame operations.

Each source is allocated a share of the word budget proportional to its weight, capped at ``max_epochs`` passes
over its text. The excess from capped sources is redistributed to the others by weight. Each document is then
repeated once per full epoch of its source, and a seeded sample covers the fractional epoch.

Edge cases: a null source is treated as a separate source, and a null text has size 0. Sources with no words
or no positive weight contribute nothing. Rows with a duplicate or null ``doc_id`` all count and are
sampled together. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from termwise.llm.columns import row_struct, word_count
from termwise.llm.tables import stored
from termwise.operators.ranking import with_running_totals, with_position
from termwise.operators.skew import lookup_join, shuffle_partitions


def compute_document_sizes(documents_df: DataFrame) -> DataFrame:
    """Return a materialised DataFrame of each document's ``doc_id``, ``source`` and ``size`` in words."""
    return stored(
        documents_df.select("doc_id", "source", word_count("text").alias("size"))
    )


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    sources_df = sizes_df.select(
        "source", col("source").isNull().alias("unnamed")
    ).distinct()
    indexed_df = with_position(sources_df, [], ["unnamed", "source"], "number")
    weights = lit([float(weight) for weight in weight_cycle])
    return indexed_df.select(
        "source",
        weights[(col("number") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def water_fill(
    sources_df: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a materialised DataFrame with one row per ``source`` and its ``source_size`` and ``weight``.

    Repeatedly capping sources and redistributing the excess converges to ``min(cap, level * weight)``.
    Sources saturate in order of ``cap / weight``, and the level is the maximum over k of the level obtained
    by capping the first k. Running totals compute all these levels without iterating over the sources. If
    the budget exceeds the sum of the caps, every source is allocated its cap.
    """
    cap = col("source_size") * lit(float(max_epochs))
    budget = budget_ratio * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    caps_df = sources_df.filter("weight > 0").withColumns(
        {"cap": cap, "full_at": cap / col("weight")}
    )
    cumulative_df = with_running_totals(
        caps_df, [], ["full_at", "source"], ["cap", "weight"]
    )
    levels = try_divide(
        lit(float(budget)) - col("cap_before"),
        col("weight_total") - col("weight_before"),
    )
    level = cumulative_df.agg(F.max(levels)).first()[0] or 0.0
    return sources_df.withColumn("target", least(cap, col("weight") * level))


@dataclass(frozen=True)
class Mix:
    """A data mixing plan. Applying it takes one lookup join on source, so texts are not sorted or grouped.

    Attributes:
        sources: One row per ``source`` with its ``source_size``, ``target``, number of full ``epochs`` and
            ``last_draw``, the largest sampling hash in the fractional epoch (null if nothing is sampled).
        seed: Determines the order in which each source's documents are sampled.
    """

    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes_df: DataFrame,
        weights_df: DataFrame,
        budget_ratio: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> Mix:
        """Compute each source's target word count and a sampling cutoff that meets it to within half a document.

        Args:
            sizes_df: Output of ``compute_document_sizes``.
            weights_df: ``source`` and ``weight`` columns. Weights of duplicate sources are summed.
            budget_ratio: Word budget as a multiple of the corpus word count.
            max_epochs: Maximum number of times a document may appear.
            seed: Seed for sampling documents for the fractional epoch.
        """
        zero_weight = lit(0.0)
        clean_weight = nanvl(col("weight").cast("double"), lit(0.0))
        combined_df = sizes_df.select(
            "source", "size", zero_weight.alias("weight")
        ).union(
            weights_df.select("source", lit(0), greatest(clean_weight, zero_weight))
        )
        totals_df = combined_df.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets_df = water_fill(stored(totals_df), budget_ratio, max_epochs)
        targets_df = targets_df.withColumns(
            {"key": _source_join_key(), "epochs": epochs}
        )

        hash_sizes_df = sizes_df.groupBy(
            _source_join_key().alias("key"), _sampling_hash(seed).alias("draw")
        ).agg(F.sum("size").alias("size"))
        # The hashes are uniform, so their high bits split even the largest source into balanced buckets.
        bucket = shiftright("draw", 62 - shuffle_partitions(sizes_df).bit_length())
        cumulative_df = stored(
            with_running_totals(hash_sizes_df, ["key"], ["draw"], ["size"], bucket)
        )
        remainder = col("target") - col("epochs") * col("source_size")
        sampled_df = lookup_join(cumulative_df, targets_df, ["key"], ["draw"]).filter(
            col("size_before") + col("size") / 2 < remainder
        )
        cutoffs_df = sampled_df.groupBy("key").agg(F.max("draw").alias("last_draw"))
        return cls(stored(targets_df.join(cutoffs_df, "key", "left").drop("key")), seed)

    def repetitions(self, sizes_df: DataFrame) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, copies, source`` per document, with ``taken`` in words."""
        sampled_words = (col("row.size") * col("copies")).alias("taken")
        copies_df = self._with_copies(sizes_df)
        return copies_df.select(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "row.source",
        )

    def apply(self, documents_df: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per document copy and copies numbered from 1 in ``epoch``.

        Input columns pass through unchanged, except that an existing ``epoch`` column is overwritten.
        """
        epoch = explode(sequence(lit(1), col("copies").cast("int"))).alias("epoch")
        exploded_df = (
            self._with_copies(documents_df).filter("copies > 0").select("row", epoch)
        )
        return exploded_df.select(
            col("row").withField("epoch", col("epoch")).alias("row")
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        keyed_df = df.select(
            row_struct(df).alias("row"),
            _source_join_key().alias("key"),
            _sampling_hash(self.seed).alias("draw"),
        )
        joined_df = lookup_join(
            keyed_df,
            self.sources.withColumn("key", _source_join_key()),
            ["key"],
            ["draw"],
        )
        extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        return joined_df.withColumn("copies", coalesce("epochs", lit(0)) + extra_copy)


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key that keeps null distinct from every source name."""
    return coalesce(concat(lit("="), col("source")), lit(""))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")
