import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.made_up import create_df, edge_case_rows, text, with_conflicting_columns
from tidemark.llm.corpus import TABLE_SCHEMAS


def write_corpus(spark, output_dir, rows, labels, benchmark_items):
    docs = create_df(
        spark,
        [
            (doc_id, doc_text, None, "web", len(doc_text or ""))
            for doc_id, doc_text in rows
        ],
        TABLE_SCHEMAS["documents"],
    )
    with_conflicting_columns(docs).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, labels, TABLE_SCHEMAS["labels"]).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, benchmark_items, TABLE_SCHEMAS["benchmark"]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    good_rows = [(doc_id, text(doc_id, 80 + doc_id)) for doc_id in range(60)]
    spam_rows = [(doc_id, "BUY NOW!! " * doc_id) for doc_id in range(100, 130)]
    # This token is fake test data.
    secret_row = (202, f"{text(202, 90)} token=madeup-madeup-madeup")
    injected_rows = [
        (200, f"{good_rows[50][1]} more"),
        (201, f"{text(201, 90)} {text(300, 20)}"),
        secret_row,
    ]
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id, _ in good_rows + spam_rows]
    input_dir = write_corpus(
        spark,
        tmp_path / "data",
        good_rows + spam_rows + injected_rows,
        labels,
        [(1, text(300, 20))],
    )

    result = corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages"))
    assert_same_rows(
        result.select("doc_id", "text").collect(),
        [*good_rows, (202, f"{text(202, 90)} [SECRET]")],
    )
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_outputs] == [63, 62, 61, 61]
    assert all(
        df.schema == spark.read.parquet(f"{input_dir}/documents.parquet").schema
        for df in stage_outputs
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_corpus(spark, tmp_path / "data", [(1, "Tea")], [], [])
    calls = []

    def flaky_stage(spark, docs, sf_dir):
        calls.append(len(calls))
        return docs.filter(
            "raise_error('stopped') IS NULL" if calls == [0, 1] else "true"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages"))
    for _ in range(2):
        assert (
            corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages")).count() == 1
        )
    assert len(calls) == 3


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(edge_case_rows(), [0, 1, 3, 4, 5, 6, 7, 10, 11]), ([], [])],
    ids=["odd", "empty"],
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, kept):
    labels = [(doc_id, 1, None) for doc_id, _ in rows]
    benchmark_items = [(None, text(908, 20)), (1, None)] if rows else []
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, benchmark_items)
    )
    assert result.columns == ["doc_id", "n_tokens", "ids", "text"]
    assert_same_rows(
        result.select("doc_id", "text").collect(),
        [(rows[i][0], rows[i][1] or "") for i in kept],
    )
