"""Allow and block lists for page addresses.

Every list entry is a canonical address: a host and the start of a path. A
blocked Bloom filter of the entries (each entry sets its bits inside one block)
drops nearly all addresses that no entry fits, and an exact join with the list
removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4  # 64-bit words in a block of the filter; an entry sets one bit in each
MAX_BLOCKS = 1 << 20  # 40 MB; longer lists get fewer bits an entry, so more reaches the exact join


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty for NULL and for a url without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for NULL and
    for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks))


def _bits(entry: Column) -> list[Column]:
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.pmod(F.xxhash64(entry, F.lit(i)), F.lit(64)).cast("int")) for i in range(WORDS)]


def blocked_bloom_filter(entries: DataFrame, entry: str, bits_per_entry: int = 16) -> tuple[DataFrame, int]:
    """The filter as one row for each block that has a bit set, and its number
    of blocks, at most ``MAX_BLOCKS``."""
    blocks = max(1, min(MAX_BLOCKS, entries.count() * bits_per_entry // (64 * WORDS) + 1))
    bits = [b.alias(f"_word{i}") for i, b in enumerate(_bits(F.col(entry)))]
    marked = entries.select(_block(F.col(entry), blocks).alias("_block"), *bits)
    return marked.groupBy("_block").agg(*(F.bit_or(f"_word{i}").alias(f"_word{i}") for i in range(WORDS))), blocks


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    rules: columns host, path and verdict. A rule fits its host and all
        subdomains where the page's path starts with the rule's. The longest
        fitting rule decides; of two equally long ones the last in text order.
        Rules with a NULL are ignored; of repeated rules one counts.
    unlisted: the verdict where no rule fits; ``rule`` is then NULL.

    Repeated pages and pages with a NULL url are kept, the latter as unlisted.
    Page columns named host, path, rule or verdict are replaced.
    """
    listed = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("_rule"), F.length("path").alias("_length"), F.col("verdict").alias("_verdict")
    ).groupBy("_rule").agg(F.max("_length").alias("_length"), F.max("_verdict").alias("_verdict"))
    lengths = sorted(r[0] for r in listed.select("_length").distinct().collect())
    bloom, blocks = blocked_bloom_filter(listed, "_rule")

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.lit(lengths) if lengths else F.array().cast("array<int>"), lambda n: n <= F.length("path"))
    starts = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    entries = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))

    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    columns = judged.columns
    # One row holds the page; the others hold an address to look up and no payload.
    page = judged.withColumn("_page", F.monotonically_increasing_id()).select(
        "_page",
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_columns"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.when(F.col("host") != "", F.array_distinct(entries)).otherwise(F.array().cast("array<string>")))).alias("_entry"),
    )
    page = page.withColumn("_columns", F.when(F.col("_entry").isNull(), F.col("_columns")))
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("_entry"))):
        hit = hit & (F.col(f"_word{i}").bitwiseAND(bit) != 0)
    possible = (
        page.withColumn("_block", _block(F.coalesce("_entry", F.lit("")), blocks))
        .join(F.broadcast(bloom), "_block", "left")
        .where(F.col("_entry").isNull() | hit)
        # No entry has a line break, so the page's own row meets no rule, and such rows spread over all tasks.
        .withColumn("_entry", F.coalesce("_entry", F.concat(F.lit("\n"), F.col("_page"))))
    )
    found = possible.join(listed, F.col("_entry") == F.col("_rule"), "left")
    best = F.max(F.when(F.col("_rule").isNotNull(), F.struct(F.length("_rule"), "_rule", "_verdict")))
    out = found.groupBy("_page").agg(F.first("_columns", ignorenulls=True).alias("_columns"), best.alias("_best"))
    return out.select(
        *(F.col("_columns").getField(c).alias(c) for c in columns),
        F.col("_best._rule").alias("rule"),
        F.coalesce("_best._verdict", F.lit(unlisted)).alias("verdict"),
    )
