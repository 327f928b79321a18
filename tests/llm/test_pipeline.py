"""Test the pipeline on a synthetic corpus covering each stage, and all queries on empty input."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from pitchlake.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, sample_folder


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        sample = pq.read_table(f"{sample_folder('sf0.001')}/{name}.parquet")
        pq.write_table(sample.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, monkeypatch):
    original = generate_text(200, "original")
    passage = generate_text(60, "passage")
    benchmark_text = generate_text(25, "item")
    clean = {n: generate_text(30, n) for n in range(60)} | dict(
        enumerate(EDGE_CASE_TEXTS, 60)
    )
    clean |= {70: generate_text(30_000, "long"), None: generate_text(30, "no id")}
    toxic = {n: f"{generate_text(30, n)} blorgwaffle" for n in range(100, 120)}
    duplicates = {200: original, 201: original, 202: f"{original} more"}
    overlapping = {
        n: f"{generate_text(80, n)}{n % 10}{passage}{n % 10}" for n in (301, 302)
    } | {303: passage}
    contaminated = {400: f"{generate_text(40, 400)} {benchmark_text}"}
    rows = [
        *(clean | toxic | duplicates | overlapping | contaminated).items(),
        (0, clean[0]),
    ]
    extra_columns = {
        name: lit("mine") for name in ("score", "predicted", "repeats", "kept", "leaks")
    }
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )
    labels = [(n, int(n in toxic)) for n in [*range(50), *range(100, 117)]]
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    stage_outputs = []
    original_settle = corpus_pipeline.settle

    def record_stage_output(df):
        materialized_df = original_settle(df)
        if materialized_df.dtypes == docs_df.dtypes:
            stage_outputs.append(collect_and_check_passthrough(materialized_df))
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "settle", record_stage_output)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    trimmed = {n: f"{generate_text(80, n)}{n % 10}{n % 10}" for n in (301, 302)}
    final = clean | {200: original} | trimmed
    expected_outputs = [
        [row for row in rows if row[0] not in toxic],
        (final | overlapping | contaminated).items(),
        (final | contaminated).items(),
        final.items(),
    ]
    for actual, expected in zip(stage_outputs, expected_outputs, strict=True):
        assert_same_rows([(row.doc_id, row.text) for row in actual], expected)
        assert all(
            row.n_chars == len(row.text) for row in actual if row.text is not None
        )
        assert all(row[name] == "mine" for row in actual for name in extra_columns)
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    assert_same_rows(
        encoded_df.select("doc_id", "ids", "round_trip"),
        [
            (doc_id, reference_tokenizer.encode(text or ""), True)
            for doc_id, text in final.items()
        ],
    )


@pytest.mark.parametrize("name", queries.__all__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert getattr(queries, name)(spark, empty_folder).collect() == []


def test_pipeline_handles_empty_corpus(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).collect() == []
