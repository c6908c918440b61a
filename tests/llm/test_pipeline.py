"""Test the corpus pipeline on synthetic documents that exercise every filtering stage."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from sectorwise.llm.corpus import SCHEMAS, read_table
from sectorwise.runtime import stage
from tests.llm.support import make_dataframe, reference_token_ids, random_prose


def write_tables(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        make_dataframe(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(spark, tmp_path):
    rng = random.Random(12)
    item = random_prose(rng, 40)
    clean = {
        **{doc_id: random_prose(rng, rng.randint(80, 400)) for doc_id in range(100)},
        None: random_prose(rng, 3000),
    }
    low_quality = {
        **{
            doc_id: random_prose(rng, 100).upper().replace(" ", "!! ")
            for doc_id in range(100, 130)
        },
        130: None,
        131: "",
    }
    duplicates = {
        200: clean[0],
        201: clean[1] + " one more",
        202: clean[1].replace(" ", "  "),
    }
    leaks = {
        300: f"{random_prose(rng, 100)} {item}",
        301: " ".join(item.split()[:20] + ["aside"] + item.split()[22:]),
    }
    rows = [*{**clean, **low_quality, **duplicates, **leaks}.items(), (5, clean[5])]
    labels = [
        *((doc_id, 1, None) for doc_id in range(80)),
        *((doc_id, 0, None) for doc_id in range(110, 132)),
    ]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, item), (2, None)]
    )

    docs_df = make_dataframe(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    columns = docs_df.columns
    expected_ids_by_stage = [{*clean, *duplicates, *leaks}, {*clean, *leaks}, {*clean}]
    for (_, run_stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs_df = stage(run_stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        assert {row.doc_id for row in docs_df.collect()} == expected_ids

    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: reference_token_ids(text) + [1] for doc_id, text in clean.items()
    }


def test_empty_tables_return_no_sequences(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path)
    assert (
        read_table(spark, data_dir, "documents").count()
        == corpus_pipeline.run(spark, data_dir).count()
        == 0
    )


def test_resumes_from_checkpoint_after_failure_and_recomputes_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    input_counts = []

    def drop_smallest_id(spark, docs_df, data_dir):
        input_counts.append(docs_df.count())
        if len(input_counts) == 2:
            raise ConnectionError
        return docs_df.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_smallest_id), ("second", drop_smallest_id)],
    )
    rows = [(doc_id, "text", None, None, None) for doc_id in range(9)]
    output_dir = str(tmp_path / "output")
    small_dir, large_dir = (
        write_tables(spark, tmp_path / str(size), documents=rows[:size])
        for size in (5, 9)
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run_with_checkpoints(spark, small_dir, output_dir)
    assert [
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir).count()
        for data_dir in (small_dir, small_dir, large_dir)
    ] == [3, 3, 7]
    assert input_counts == [5, 4, 4, 9, 8]
    monkeypatch.setattr(corpus_pipeline, "read_definition", lambda: "another tokenizer")
    corpus_pipeline.run_with_checkpoints(spark, large_dir, output_dir)
    assert input_counts[5:] == [9, 8]
