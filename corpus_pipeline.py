"""Build a training mix from raw documents: language filtering, deduplication, decontamination, PII redaction, mixing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns, including any extra ones. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from termwise.llm.decontamination import drop_contaminated
from termwise.llm.jaccard import drop_near_duplicates
from termwise.llm.language import LanguageModel, filter_by_language_score
from termwise.llm.mixing import Mix, assign_cyclic_weights, compute_document_sizes
from termwise.llm.pii import PiiDetector
from termwise.llm.pii_surrogates import generate_surrogate_examples
from termwise.llm.queries import SOURCE_WEIGHTS
from termwise.llm.tables import read_table, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in ``lang``.

    A row's own ``lang`` may be null. If it is null in every row, no language is known and the result is empty.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``. Keep all rows, even null texts."""
    redacted = docs.withColumn(
        "text", PiiDetector.fit(generate_surrogate_examples(spark)).redact("text")
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights, numbering repeats in ``epoch``. Null counts as its own source."""
    sizes = compute_document_sizes(docs)
    return Mix.plan(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
