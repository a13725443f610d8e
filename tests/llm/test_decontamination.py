"""Tests for decontamination, using benchmark items inserted into synthetic documents."""

import pytest
from pyspark.sql.functions import lit

from termwise.llm.decontamination import with_contamination, drop_contaminated
from termwise.sources.scratch import create_literal_table
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows

BENCHMARK_ITEMS = [
    (size, generate_text(("item", size), size, "abcdéfgh"))
    for size in (2, 5, 6, 12, 13, 20, 21, 36, 37, 70, 400)
]


def make_benchmark_df(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "index_bytes", [8 << 20, 2_000], ids=["one_pass", "several_passes"]
)
def test_detects_full_and_truncated_items_at_any_offset_and_document_length(
    spark, index_bytes
):
    def make_contaminated_text(item, fraction, offset):
        words = item.split()
        passage = ", ".join(words[: round(fraction * len(words))]).upper()
        return f"{generate_text(offset, offset)} {passage}. {generate_text(0, offset % 50)}"

    texts = [
        make_contaminated_text(item, fraction, offset)
        for _, item in BENCHMARK_ITEMS
        for fraction in (1, 0.82, 0.6)
        for offset in (0, 31, 127, 3_000)
    ]
    texts = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, " ".join(item for _, item in BENCHMARK_ITEMS)]
        )
    )
    actual_df = with_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, BENCHMARK_ITEMS * 2),
        index_bytes=index_bytes,
    )
    assert {
        row.doc_id: row.leaks for row in actual_df.drop("text").collect()
    } == brute_force.leaks(texts, BENCHMARK_ITEMS)


def test_drop_contaminated_filters_rows_independently_and_preserves_columns(spark):
    clean_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (2, None),
    ]
    df = make_documents_df(
        spark, [*clean_rows, (1, BENCHMARK_ITEMS[5][1]), (None, BENCHMARK_ITEMS[6][1])]
    ).withColumn("LEAKS", lit(0))
    assert_same_rows(
        drop_contaminated(df, make_benchmark_df(spark, BENCHMARK_ITEMS)),
        [(*row, 0) for row in clean_rows],
    )
    assert_same_rows(
        drop_contaminated(df, make_benchmark_df(spark, [(1, None), (2, "...")])), df
    )
