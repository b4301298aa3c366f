"""Test the corpus pipeline stages on documents with known expected outcomes."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quayload.llm import frames
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, create_corpus, generate_prose, words

CLEAN, JUNK = range(100, 160), range(200, 230)
SHORT, NEAR_COPY, LEAK = 300, 301, 302


def write_tables(spark, data_dir, rows) -> str:
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)]
    tables = {
        "documents": create_corpus(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, generate_prose(900, 33))], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_prose(doc_id)) for doc_id in CLEAN),
    ]
    rows += [(doc_id, generate_prose(doc_id).replace("a", "#")) for doc_id in JUNK]
    rows += [
        (SHORT, " ".join(words(1, 12))),
        (NEAR_COPY, generate_prose(100) + " more"),
        (LEAK, f"{generate_prose(9)} {generate_prose(900, 33)}"),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_columns, remaining_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = frames.stored(stage(spark, docs, data_dir), name)
        remaining_ids[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == input_columns

    assert remaining_ids["quality_classifier"].isdisjoint(JUNK)
    assert remaining_ids["quality_rules"] == {*CLEAN, 4, 5, 6, None, NEAR_COPY, LEAK}
    assert remaining_ids["near_duplicates"] == {*CLEAN, 4, 5, None, LEAK}
    assert (
        remaining_ids["decontamination"]
        == remaining_ids["packing"]
        == {*CLEAN, 4, 5, None}
    )
    assert docs.filter("doc_id = 5").count() == 1


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_excluded_ids_are_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    filtered_docs = frames.exclude_docs(
        create_corpus(spark, [(1, "a"), (2, "b"), (None, "c")]),
        create_corpus(spark, [(2, ""), (None, "")]),
    )
    filtered_docs.explain()
    assert join in capsys.readouterr().out
    assert_rows_equal(filtered_docs.select("text"), [("a",)])
