"""Every stage of the corpus pipeline on made-up documents with nulls, repeated rows and no ``n_chars`` column."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

import corpus_pipeline as pipeline

LONG = " ".join(f"word{k}" for k in range(300))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in which every third one is toxic, with their labels; the addresses and numbers are made up."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, f"{'vile awful slur' if k % 3 == 0 else 'kind calm note'} about thing{k} and other{k * 7}", f"s{k % 2}", "own") for k in range(400)]
    rows += [(1001, LONG, "s0", "own"), (1002, LONG + " more", None, "own"), (1003, LONG, "s1", None), (1004, None, "s0", "own"), (1005, "", "s1", "own")]
    rows += [(1006, "calm note, write to a.b@mail.example.com now", "s0", "own"), (None, "calm note without id", "s0", "own"), (1007, "twice calm note", "s0", "own"), (1007, "twice calm note", "s0", "own")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, _toxicity string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_filter_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kind = pipeline.drop_toxic(spark, docs, folder)
    assert kind.columns == docs.columns
    rows = kind.collect()
    assert not any("slur" in (r["text"] or "") for r in rows) and sum("thing" in (r["text"] or "") for r in rows) == 266
    assert sum(r["text"] == "twice calm note" for r in rows) == 2 and all(r["_toxicity"] in ("own", None) for r in rows)
    kept = {r["doc_id"] for r in pipeline.drop_near_duplicates(spark, docs, folder).collect()}
    assert kept == {r["doc_id"] for r in docs.collect()} - {1002, 1003}
    redacted = pipeline.redact(spark, docs, folder)
    texts = {r["doc_id"]: r["text"] for r in redacted.collect()}
    assert redacted.columns == docs.columns and "@" not in texts[1006] and "calm note" in texts[1006] and texts[1001] == LONG


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing_runs_one_python_step_at_a_time(spark, folder):
    packed = pipeline.pack(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        packed.explain()
    assert plan.getvalue().count("MapInArrow") == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_pipeline(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    assert packed and all(r["offset"] + r["length"] <= 1024 for r in packed)
    assert not {1002, 1003} & {r["doc_id"] for r in packed}
