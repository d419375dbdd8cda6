"""The text operators over a folder of tables: each function takes a
SparkSession and the folder, and returns one row for each row it judged."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    contamination, language, lattice_lm, near_duplicates, near_vectors, neighbours, packing, ranked_search, sharding, toxicity, url_filter,
)
from cartlens.sources.tables import read_table


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes. Documents with the
    same text stand together."""
    docs = read_table(spark, sf_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    measured = docs.withColumns({
        "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary")), "_order": F.xxhash64(text)})
    return shards_of(measured)


def shards_of(measured: DataFrame) -> DataFrame:
    dealt = sharding.shard_evenly(measured, key="_order", size="size", tie="doc_id", shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


#: Host, start of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")


def fold(folds: int) -> Column:
    """A document's fold, from its id alone, so that a held-out fold stays the same."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled documents of four
    folds in five."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three folds in four."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    filters = language.fit_language_filters(docs.where(~held_out))
    told = language.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), filters)
    return told.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token sequences of 2048 ids with next to no padding."""
    pieces = packing.pack_texts(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with how much of it agrees."""
    found = contamination.find_leaks(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of each whole document under a subword lattice, and
    under single words, learned from four folds in five."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    model = lattice_lm.fit_lattice(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    scored = lattice_lm.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"), words=4)


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies, within its label, that each embedding belongs to."""
    return near_vectors.near_vector_groups(read_table(spark, sf_dir, "embeddings"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.search_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
