"""Tests for the pipeline stages on a corpus with injected test cases. All texts and addresses are synthetic."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from termwise.llm.tables import read_table, stored
from tests.llm.corpus import generate_text, write_corpus
from tests.support import mark_query


@mark_query(corpus_pipeline.run, on="empty_corpus")
def test_empty_corpus_produces_empty_mix(run):
    assert run.result.isEmpty() and run.result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
    ]


@mark_query(corpus_pipeline.run, on="odd_corpus")
def test_edge_case_corpus_produces_distinct_texts_per_epoch(run):
    rows = run.result.collect()
    assert rows and all(row.n_chars == len(row.text) and row.epoch <= 3 for row in rows)
    assert max(Counter((row.text, row.epoch) for row in rows).values()) == 1


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id)) for doc_id in range(40)] + [
        (None, generate_text("no id"))
    ]
    dropped_by_stage = {
        "language_id": [(100, None), (101, "1 2 3")],
        "near_duplicates": [
            (102, generate_text(0).upper()),
            (103, f"{generate_text(1)} and more"),
            clean_rows[2],
        ],
        "decontamination": [
            (
                104,
                f"{generate_text('before')} {generate_text('item', 20)} {generate_text('after')}",
            )
        ],
        "personal_data": [],
    }
    rows = [
        *clean_rows,
        (105, f"{generate_text('private')} ann@example.org"),
        *sum(dropped_by_stage.values(), []),
    ]
    labelled_rows = [(*row, "xx", f"source {i % 3}") for i, row in enumerate(rows)]
    data_dir = write_corpus(
        tmp_path, documents=labelled_rows, benchmark=[(1, generate_text("item", 20))]
    )
    docs_df = read_table(spark, data_dir, "documents").withColumns(
        {"leaks": lit(1), "size": lit("own")}
    )
    columns = docs_df.columns
    expected_ids = Counter(doc_id for doc_id, _ in rows)

    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = stored(stage(spark, docs_df, data_dir))
        expected_ids -= Counter(doc_id for doc_id, _ in dropped_by_stage[name])
        assert (
            docs_df.columns == columns
            and Counter(row.doc_id for row in docs_df.collect()) == expected_ids
        )
    assert {row[:2] for row in docs_df.collect()} == {
        *clean_rows,
        (105, f"{generate_text('private')} <EMAIL>"),
    }
    source_counts = Counter(
        row.source for row in mix_stage(spark, docs_df, data_dir).collect()
    )
    assert source_counts == {"source 0": 7, "source 1": 14, "source 2": 21}
