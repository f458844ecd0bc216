"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from cnvlake.session import checkpoint
from tests.builders import row_multiset, make_df
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, make_doc, make_prose

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_dataset(spark, dataset_dir, rows, labels):
    make_corpus(spark, rows).write.parquet(f"{dataset_dir}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{dataset_dir}/labels.parquet")
    return str(dataset_dir)


def test_every_stage_takes_effect_and_preserves_clean_docs(spark, tmp_path):
    clean_texts = {doc_id: make_prose(doc_id, 80 + doc_id) for doc_id in range(30)}
    rows = [
        make_doc(doc_id, f"{text}\nAll rights reserved.", f"site{doc_id % 15}")
        for doc_id, text in clean_texts.items()
    ]
    # The low-quality documents are deliberately corrupted prose, and the password is a dummy value.
    rows += [
        make_doc(
            doc_id, make_prose(doc_id, 90).replace(" ", "### "), f"site{doc_id % 15}"
        )
        for doc_id in range(100, 115)
    ]
    rows += [
        make_doc(200, f"{clean_texts[3]} again"),
        make_doc(201, f"{make_prose(201, 90)} password=made-up-for-the-test"),
        *EDGE_CASE_DOCS,
    ]
    rows += [
        make_doc(300 + i, make_prose("syndicated", 95), f"site{i}") for i in range(15)
    ]
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id in (*range(20), *range(100, 110))
    ] + [(9001, None, None)]
    dataset_dir = write_dataset(spark, tmp_path, rows, labels)

    docs_df = original_df = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint(stage(spark, docs_df, dataset_dir))
        assert docs_df.dtypes == original_df.dtypes
    expected = clean_texts | {
        201: f"{make_prose(201, 90)} password=[REDACTED]",
        9004: make_prose("repeated", 70),
    }
    expected[300] = make_prose("syndicated", 95)
    actual = row_multiset(
        docs_df.where("doc_id BETWEEN 0 AND 9004"), "doc_id", "text", "n_chars"
    )
    assert actual == {(doc_id, text, len(text)): 1 for doc_id, text in expected.items()}
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, dataset_dir)
    assert row_multiset(packed_df.where("start = 0"), "doc_id") == row_multiset(
        docs_df, "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [make_doc(1, "a b c")]], ids=["empty", "one"])
def test_run_materializes_each_stage_and_returns_packed_pieces(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_dataset(spark, tmp_path, rows, []))
    assert (
        list(row_multiset(packed_df, "doc_id", "length", "sequence_id", "offset"))
        == [(1, 4, 0, 0)][: len(rows)]
    )
