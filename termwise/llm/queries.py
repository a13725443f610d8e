"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
)

from termwise.llm import warc
from termwise.llm.archive import Archive
from termwise.llm.columns import held_out
from termwise.llm.decontamination import with_contamination
from termwise.llm.jaccard import jaccard_join
from termwise.llm.language import LanguageModel
from termwise.llm.licence_templates import BASE_PHRASES, TEMPLATES
from termwise.llm.licences import scan_licences
from termwise.llm.mixing import Mix, assign_cyclic_weights, compute_document_sizes
from termwise.llm.pii import PiiDetector
from termwise.llm.pii_candidates import BASE_PII_TYPES
from termwise.llm.pii_surrogates import generate_surrogate_examples
from termwise.llm.tables import read_table
from termwise.llm.toxicity import ToxicityModel
from termwise.llm.urls import ALLOW, BLOCK, UrlRule, is_junk_page, classify_urls
from termwise.sources.scratch import get_checkpoint_dir

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then reconstruct the records and return their index.

    If ``folder`` is omitted, the archive is stored in the checkpoint directory until the application ends.
    """
    archive = Archive(
        spark,
        folder or get_checkpoint_dir(spark).temporary_child("termwise-archive").path,
    )
    archive.add(warc.build_warc_records(read_table(spark, data_dir, "pages")))
    return warc.build_page_index(archive.records())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a SHA-256 of the base spans only."""
    detector = PiiDetector.fit(generate_surrogate_examples(spark))
    pii_df = read_table(spark, data_dir, "documents").select(
        "doc_id", detector.spans("text").alias("found")
    )
    base_spans = F.filter("found", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_PII_TYPES),
        digest,
        format_spans("found").alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes, reporting base phrase positions separately.

    ``score`` is the highest template coverage among the document's ``spans``.
    """
    scanned_df = read_table(spark, data_dir, "documents").select(
        "doc_id", scan_licences("text").alias("scan")
    )
    spans = col("scan.spans")
    base_spans = F.filter(
        spans,
        lambda span: span["template"].isin(
            [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
        ),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "scan.n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's junk page rate."""
    pages_df = read_table(spark, data_dir, "pages")
    outcomes_df = pages_df.select("url", is_junk_page("html").alias("bad"))
    return classify_urls(
        pages_df.select("page_id", "url"), outcomes_df, URL_RULES
    ).drop("url")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 75% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    sizes_df = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return Mix.plan(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    ).repetitions(sizes_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training for evaluation."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = held_out("doc_id", folds=3, fold=1)
    prediction = LanguageModel.fit(documents_df.filter(~is_held_out)).predict("text")
    predictions_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and the item with the highest containment."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = with_contamination(
        documents_df, read_table(spark, data_dir, "benchmark")
    )
    max_containment = array_max("leaks.containment")
    best_match = get(
        "leaks", array_position("leaks.containment", max_containment).cast("int") - 1
    )
    return contamination_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(max_containment, lit(0.0)).alias("containment"),
        best_match["item_id"].alias("item_id"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a quarter of the documents are ``held_out`` from training."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = held_out("doc_id", folds=4, fold=2)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    score = ToxicityModel.fit(documents_df, labels_df).score("text")
    scored_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
