"""The pipeline as a whole, on a small folder of made-up tables with odd rows."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string"
DOCUMENTS, LABELS, BENCHMARK = "documents.parquet", "labels.parquet", "benchmark.parquet"


def _prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    common = [f"{a}{b}" for a in "bcdfghlmnprst" for b in ("a", "e", "in", "or", "us")]
    return " ".join(rng.choice(common) + rng.choice(common) for _ in range(words))


def _rows() -> list[tuple]:
    """Texts made up for the test, by what should become of them."""
    question = _prose(900, 30)
    texts = {k: _prose(k) for k in range(40)}
    texts |= {100: texts[3], 101: texts[3] + " more", 102: None, 103: "", 104: "too short", 105: "same words " * 100,
              106: f"{_prose(106)} {question} {_prose(107)}", 108: _prose(108) + " mail jo.doe@mail.example.com now", 109: _prose(109, 30_000)}
    return [(k, t, None if k % 5 == 0 else "en", "s", len(t or ""), "x") for k, t in texts.items()], question


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, question = _rows()
    spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3).write.parquet(f"{path}/{DOCUMENTS}")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 40, 2)] + [(105, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/{LABELS}")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{path}/{BENCHMARK}")
    return path


def test_every_decision_takes_effect(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = sorted(r.doc_id for r in rows)
    assert ids == [*range(40), 108, 109]  # one row each: copies, odd, short, looping and leaked texts are gone
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {k: t for k, t, *_ in _rows()[0]}
    for row in rows:
        if row.doc_id != 108:
            assert list(row.ids) == model.encode(texts[row.doc_id]) and row.decoded == model.decode(row.ids)
        else:
            assert "jo.doe" not in row.decoded and texts[108][:300] in row.decoded


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/{DOCUMENTS}")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where(F.col("doc_id") < 3), folder).columns == docs.columns
