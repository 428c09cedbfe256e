"""End-to-end tests for the corpus pipeline, using sample documents with injected test cases."""

import pytest

import corpus_pipeline
from drillframe.llm.tables import SCHEMAS, read_table
from drillframe.sources.inline import create_dataframe
from drillframe.sources.storage import materialize
from tests.helpers import read_stored_rows
from tests.llm.corpus import generate_text


@pytest.fixture
def corpus_with(spark, small_data_dir, tmp_path):
    def write_corpus(docs_df):
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = read_table(spark, small_data_dir, "benchmark")
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_stages_drop_injected_cases_and_pack_remaining_documents(
    spark, small_data_dir, corpus_with
):
    sample = read_stored_rows(small_data_dir, "documents")
    benchmark_text = read_stored_rows(small_data_dir, "benchmark")[0]["text"]
    cases_by_stage = {
        "language_id": {
            9001: None,
            9002: "12 34 !!",
            9003: generate_text(1, 80, "αβγδεζηθ"),
        },
        "simhash_near_dedup": {
            9004: sample[0]["text"],
            9005: sample[1]["text"].replace(" ", "\t"),
        },
        "benchmark_decontamination": {
            9006: f"{sample[2]['text'][:300]} {benchmark_text.upper()}"
        },
        "best_fit_packing": {},
    }
    rows = [
        (*case, None, "planted", None)
        for cases in cases_by_stage.values()
        for case in cases.items()
    ]
    sample_df = read_table(spark, small_data_dir, "documents")
    corpus_dir = corpus_with(
        sample_df.union(create_dataframe(spark, rows, SCHEMAS["documents"]))
    )

    docs_df = read_table(spark, corpus_dir, "documents")
    assert [name for name, _ in corpus_pipeline.PIPELINE_STAGES] == list(cases_by_stage)
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == sample_df.dtypes
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        removed_ids = input_ids - {row.doc_id for row in docs_df.collect()}
        assert {doc_id for doc_id in removed_ids if doc_id > 9000} == set(
            cases_by_stage[name]
        )
        assert len(removed_ids) < 0.15 * len(input_ids)
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(
        docs_df.collect()
    )


def test_empty_corpus_returns_no_sequences(spark, corpus_with):
    corpus_dir = corpus_with(create_dataframe(spark, [], SCHEMAS["documents"]))
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
