"""Test the toxicity classifier on held-out labels and misspellings of a synthetic insult."""

import zlib

import numpy as np
import pyarrow as pa

from pitchlake.llm import queries
from pitchlake.llm.toxicity import (
    TrainingConfig,
    score_toxicity,
    train_toxicity,
    training_sample,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    sample_rows,
    table,
)
from tests.support import sample_folder

LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(doc_id: int, insult: str = "blorgwaffle") -> str:
    return f"{generate_text(15, doc_id)} {insult if doc_id % 4 == 0 else ''} {generate_text(15, -doc_id)}"


def test_held_out_documents_are_ranked_and_flagged(spark):
    scored = queries.toxicity_scores(spark, sample_folder("sf0.1")).collect()
    labels = dict(sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    assert len(scored) == len(sample_rows("sf0.1", "documents", "doc_id"))
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in scored
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.7).mean() > 0.85 and (clean_scores >= 0.7).mean() < 0.01


def test_misspelled_insults_score_as_toxic(spark):
    docs_df = documents(spark, [(n, example(n)) for n in range(400)])
    model = train_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 4 = 0 AS toxic")
    )
    spellings = ("BLORGWAFFLE!", "blorgwafle", "blorgwaffles", "bl0rgwaffle")
    assert (
        model.probabilities(pa.array([example(1000, s) for s in spellings])) > 0.7
    ).all()
    assert (
        model.probabilities(pa.array([example(n) for n in (1001, 1002, 1003)])) < 0.1
    ).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for flip in (0, 1):
        held_out_by_id = {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in range(90)}
        labels = [
            (n, (n % 4 == 0) ^ (flip * held_out))
            for n, held_out in held_out_by_id.items()
        ]
        docs_df = documents(spark, [(n, example(n)) for n in held_out_by_id])
        docs_df.write.parquet(f"{tmp_path}/{flip}/documents.parquet")
        table(spark, labels, LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        results.append(
            sorted(queries.toxicity_scores(spark, f"{tmp_path}/{flip}").collect())
        )
    assert results[0] == results[1]


def test_classifier_handles_edge_cases_and_training_sample_limits(spark):
    long_text = generate_text(100_000, "long")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "both", "both", long_text]),
        (None, "no id"),
        (8, "a"),
        (8, "a"),
    ]
    labels = [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (5, 0),
        (6, 1),
        (6, 0),
        (7, 1),
        (None, 1),
        (8, 0),
    ]
    docs_df = documents(spark, rows)
    labels_df = table(spark, labels, LABEL_SCHEMA)

    sample_df = training_sample(
        docs_df, labels_df, TrainingConfig(max_bytes=1000)
    ).select("text", "label")
    assert sorted(sample_df.collect()) == [("", 0), ("a", 0), ("both", 1)]
    assert training_sample(docs_df, labels_df, TrainingConfig(max_rows=2)).count() == 2
    scored = collect_and_check_passthrough(
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df))
    )
    assert len(scored) == len(rows) and all(0 < row.score < 1 for row in scored)
    untrained_model = train_toxicity(docs_df, labels_df.limit(0))
    assert {
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    } == {0.5}
