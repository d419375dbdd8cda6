"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the documents that the stage before it kept,
and the folder of tables; ``run`` writes what a stage returns as Parquet under
the session's checkpoint folder and reads it again for the next one, so a lost
executor never repeats more than one stage. All stages but the last return the
columns of their documents unchanged, whatever they are called.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import contamination, language, near_duplicates, packing, toxicity
from cartlens.llm.queries import tokenizer_file
from cartlens.session import run_folder
from cartlens.sources.tables import read_table

TOXIC = 0.5
LEAST_LANGUAGE_SCORE = 0.3  # share of a text's n-grams that its language must know
LEAST_PASSAGE = 8  # words in common with a benchmark item; fewer, such as the answer "yes", are no evidence


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``judge`` keeps of ``docs``. It sees the columns that no stage needs
    under other names, so that none clashes with a column it adds."""
    others = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return judge(docs.withColumnsRenamed(others)).select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored as clean by a model of the labelled ones. A document
    with a NULL text is clean."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("_toxic"))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"), toxic="_toxic")
    return _kept(docs, lambda own: toxicity.score_toxicity(own, model).where(F.col("toxicity") < TOXIC))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have. Documents without
    a letter, NULL texts included, have none."""
    filters = language.fit_language_filters(docs)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return _kept(docs, lambda own: language.predict_language(own, filters).where(known))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest
    doc_id. Rows with a NULL doc_id stay. Of rows that repeat doc_id and text one
    stays; different texts under one doc_id stay if any of them would."""
    groups = near_duplicates.near_duplicate_groups(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    known = groups.where("doc_id IS NOT NULL").checkpoint()
    left = docs.join(known.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")
    repeated = known.where("kept AND rows > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark of LEAST_PASSAGE words."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    leaked = F.exists("leaks", lambda leak: leak["matched"] >= LEAST_PASSAGE)
    return _kept(docs, lambda own: contamination.find_leaks(own, benchmark).where(~leaked))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, in pieces that fill sequences of 2048."""
    return packing.pack_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
