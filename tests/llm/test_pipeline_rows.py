"""Rows of unusual shape in packing and in the corpus pipeline."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm import packing
from cartlens.llm.queries import tokenizer_file


def test_very_long_runs_of_blanks_are_packed(spark):
    from tokenizers import Tokenizer

    texts = {1: "a" + " " * 1_000_000 + "b", 2: "x" * 90_000 + "\n" * 12_000 + "y", 3: "?" + "\t \u3000" * 40_000}
    got = packing.pack_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tokenizer_file("byte_bpe_50k.tiktoken")).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        own = got[got.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(i, "<u4") for i in own.ids])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END]


def test_repeated_rows_stay_once_and_own_columns_unchanged(spark, tmp_path):
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(1, words, "own"), (2, "one other text that stands alone", "own"), (2, "one other text that stands alone", "own"),
            (3, words, "own"), (3, "a second text under the same number", "own"), (4, "yes it is", "own"), (None, words, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string").withColumn("toxicity", F.lit("high"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(0, words), (1, words), *[(r[0], r[1]) for r in (rows[1], rows[3], rows[4], rows[5])]])

    passage = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, "yes"), (2, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked = spark.createDataFrame([(9, "before " + passage, "own", "low")], docs.schema)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs.union(leaked), str(tmp_path))
    assert kept.columns == docs.columns and kept.where("leaks = 'own' AND toxicity = 'high'").count() == kept.count() == len(rows)
