"""End-to-end corpus pipeline tests. The insult, email address and benchmark question are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from txnrisk.llm import queries
from txnrisk.llm.corpus import materialize
from txnrisk.session import create_local_df
from txnrisk.sources.tables import table_path

QUESTION = "which of these twelve words would you expect to find in this test"
CLEAN = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 200)]
TOXIC = [
    (doc_id, f"{generate_text(doc_id, 80)} nincompoop") for doc_id in range(200, 230)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    # Document 1 is a toxic near-duplicate of document 2. It is dropped first, so document 2 must survive deduplication.
    scenario_rows = [
        (1, f"{generate_text(1, 3000)} nincompoop"),
        (2, generate_text(1, 3000)),
        (3, f"{generate_text(1, 3000)} more"),
    ]
    scenario_rows += [
        (4, f"{generate_text(4, 50)} {QUESTION}"),
        (5, "write to someone@example.com today"),
    ]
    labels = [
        (doc_id, 1, int((doc_id, text) in TOXIC)) for doc_id, text in CLEAN + TOXIC
    ]
    tables = {
        "documents": create_documents_df(
            spark, [*scenario_rows, *CLEAN, *TOXIC, *edge_case_rows()]
        ).selectExpr("*", "0L AS n_chars"),
        "labels": create_local_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(path, name))
    return path


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs, removed_ids = queries.read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder))
        assert result_df.dtypes == docs.dtypes
        removed_ids[name], docs = (
            sorted(
                doc_id
                for (doc_id,) in as_multiset(docs.select("doc_id"))
                - as_multiset(result_df.select("doc_id"))
            ),
            result_df,
        )
    assert removed_ids == {
        "toxicity": [1, *range(200, 230)],
        "near_duplicates": [3, 9001, 9002, 9003],
        "decontamination": [4],
        "personal_data": [],
    }
    assert docs.filter("doc_id = 5").select("text", "n_chars").first() == (
        "write to <EMAIL> today",
        22,
    )
    chunk_columns = ["doc_id", "piece", "length", "ids_crc32"]
    assert as_multiset(
        corpus_pipeline.run(spark, folder).select(chunk_columns)
    ) == as_multiset(queries.pack_documents(docs).select(chunk_columns))


def test_all_stages_handle_empty_input(spark, folder):
    empty_df = queries.read_table(spark, folder, "documents").limit(0)
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
