"""Ranked search: the best documents for each of many query texts.

Documents are read once. What is kept of one is its length and how often it
holds the terms that occur in some query, and these are dealt into shards. A
shard builds its posting lists and answers every query with its own best
documents, which then merge into the best overall.

Within a shard a query adds up its rarest terms first. As soon as the terms left
can't lift a document past the best found so far, only documents that are still
in the running are looked up in their lists (MaxScore). The most frequent terms
are bounded in pairs: a list of the documents that hold both gives the most they
add together, which is less than the sum of what each adds at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import SLICE_BYTES, slices, split_words, word_hashes
from cartlens.operators.ranking import top_k_per_group
from cartlens.session import work_root

PAIRED_TERMS = 12  # most frequent terms of a query that are bounded in pairs
SHARD_DOCUMENTS, SHARD_POSTINGS = 16_384, 4_000_000  # wanted in a shard, at most
STRIP_TERMS = 1_000_000  # terms of all queries that a shard answers at a time
FILTER_BUCKETS = 128  # of 32,768 bits each; the filter's size doesn't depend on the queries

#: Bytes as they count for terms: A-Z lower-cased, letters, digits and all
#: non-ASCII characters kept, the rest blank.
FOLDED = np.array([c | 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def _folded(texts: pa.Array) -> pa.Array:
    _, offsets, data = texts.buffers()
    data = pa.py_buffer(FOLDED[np.frombuffer(data, np.uint8)]) if data else data
    return pa.StringArray.from_buffers(len(texts), offsets, data, offset=texts.offset)


def _cut(texts: pa.Array) -> Iterator[pa.Array]:
    """A single folded text in pieces of about SLICE_BYTES, cut at blanks."""
    data, at = texts[0].as_buffer().to_pybytes(), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield pa.array([data[at:end]]).cast(pa.string())
        at = end


def term_counts(texts: pa.Array, wanted=None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and text, term and occurrences of each
    distinct one in it. Terms are 64-bit hashes; ``wanted`` may pick some."""
    lengths, found, done = [], [], 0
    for part in slices(texts):
        part = _folded(part)
        long = len(part) == 1 and len(part[0].as_buffer() or b"") > 2 * SLICE_BYTES
        counts = np.zeros(len(part), np.int64)
        for piece in _cut(part) if long else (part,):
            words = split_words(piece)
            hashes = word_hashes(words.distinct)
            counts += words.counts
            owner = np.repeat(np.arange(len(piece)), words.counts)
            keep = wanted(hashes)[words.codes] if wanted else slice(None)
            place, n = np.unique(owner[keep] * len(hashes) + words.codes[keep], return_counts=True)
            found.append((place // max(len(hashes), 1) + done, hashes[place % max(len(hashes), 1)], n))
        lengths.append(counts)
        done += len(part)
    owner, term, n = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((term, owner))  # a term may be in several pieces of one text
    owner, term, n = owner[order], term[order], n[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])]) if len(owner) else np.zeros(0, int)
    return np.concatenate(lengths), owner[new], term[new].view(np.int64), np.add.reduceat(n, new) if len(new) else n


def _lists(values: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32), values)


class Postings:
    """Posting lists of one shard: the documents that hold each term, in order,
    and what the term adds to their scores."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, terms: int, documents: int):
        order = np.lexsort((document, term))
        self.at = np.searchsorted(term[order], np.arange(terms + 1))
        self.document, self.impact, self.documents = document[order], impact[order], documents
        self.pairs: dict[tuple[int, int], int] = {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.at[term], self.at[term + 1])
        return self.document[own], self.impact[own]

    def most(self, term: int) -> int:
        return int(self.of(term)[1].max(initial=0))

    def most_of_pair(self, a: int, b: int) -> int:
        """The most that two terms add to a document, from the list of those that hold both."""
        if (a, b) not in self.pairs:
            (x, gain_x), (y, gain_y) = self.of(a), self.of(b)
            _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            self.pairs[a, b] = max(self.most(a), self.most(b), int((gain_x[i] + gain_y[j]).max(initial=0)))
        return self.pairs[a, b]

    def bounds(self, terms: list[int]) -> list[int]:
        """For each place in ``terms`` the most that the terms from there on add."""
        out, left, paired = [0] * (len(terms) + 1), len(terms), max(0, len(terms) - PAIRED_TERMS)
        while left > 0:
            last = out[left]
            out[left - 1] = last + self.most(terms[left - 1])
            if left - 2 < paired:
                left -= 1
                continue
            out[left - 2] = last + self.most_of_pair(*sorted(terms[left - 2 : left]))
            left -= 2
        return out

    def search(self, terms: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores; ``terms`` come rarest first."""
        score, rest, running, least = np.zeros(self.documents, np.int64), self.bounds(terms), None, 0
        for i, term in enumerate(terms):
            if self.documents > k and score.max() > rest[i]:
                least = np.partition(score, -k)[-k]
                if running is not None or rest[i] < least:
                    running = np.flatnonzero(score + rest[i] >= least) if running is None else running[score[running] + rest[i] >= least]
            holders, gain = self.of(term)
            if running is None:
                score[holders] += gain
            elif len(holders):
                place = np.searchsorted(holders, running).clip(max=len(holders) - 1)
                held = holders[place] == running
                score[running[held]] += gain[place[held]]
        least = np.partition(score, -k)[-k] if self.documents > k else 0
        top = np.flatnonzero(score >= max(least, 1))
        top = top[np.lexsort((top, -score[top]))][:k]
        return top, score[top]


def _wanted_terms(asked: DataFrame):
    """A test for hashes that may be in ``asked.term``: a bit for each 22-bit ending."""
    ending = F.pmod("term", F.lit(FILTER_BUCKETS << 15))
    rows = asked.select(ending.alias("e")).groupBy(F.shiftright("e", 15).alias("bucket")).agg(F.bitmap_construct_agg(F.col("e") % (1 << 15)).alias("bits"))
    bits = np.zeros((FILTER_BUCKETS, 4096), np.uint8)
    for row in rows.collect():
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return np.unpackbits(bits.reshape(-1), bitorder="little").astype(bool)


def search_documents(documents: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text", query: str = "item_id",
                     query_text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query: columns ``query``,
    rank (from 1), ``key`` and score.

    A term is a longest run of letters, digits and non-ASCII characters, with
    A-Z lower-cased. A document's score adds, for each distinct term of the
    query, the term's weight times a share that grows with its occurrences and
    shrinks with the document's length (BM25 in whole numbers). Documents that
    hold no term of a query aren't listed for it. Equal scores are ranked by
    ``key``, NULL last; repeated rows are ranked each on its own. Queries with a
    NULL id are left out, and rows that share an id are one query. Terms are
    told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    work_root(spark)

    @F.arrow_udf("array<long>")
    def terms_of(texts: pa.Array) -> pa.Array:
        _, owner, term, _ = term_counts(texts)
        return _lists(term, owner, len(texts))

    asked = queries.where(F.col(query).isNotNull()).select(F.col(query).alias("item"), F.explode(terms_of(F.col(query_text))).alias("term")).distinct().checkpoint()
    bits = spark.sparkContext.broadcast(_wanted_terms(asked))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wanted(hashes: np.ndarray) -> np.ndarray:
            return bits.value[hashes & np.uint64(len(bits.value) - 1)]

        for batch in batches:
            n, owner, term, times = term_counts(batch["text"], wanted)
            yield pa.record_batch({"id": batch["id"], "n": pa.array(n), "terms": _lists(term, owner, len(n)), "times": _lists(times, owner, len(n))}).filter(pa.array(n > 0))

    kind = documents.schema[key].dataType.simpleString()
    index = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        read, f"id {kind}, n long, terms array<long>, times array<long>").checkpoint()
    total, length, postings = index.agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(held, "term").select("item", "term", weight.alias("weight")).checkpoint()

    shards = max(1, -(-total // SHARD_DOCUMENTS), -(-(postings or 0) // SHARD_POSTINGS))
    strips = -(-weighted.count() // STRIP_TERMS) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = index.select("*", F.pmod(F.xxhash64("id", "n", "terms"), F.lit(shards)).cast("int").alias("shard"), every(strips).alias("strip"))
    asking = weighted.select("*", F.pmod(F.xxhash64("item"), F.lit(strips)).cast("int").alias("strip"), every(shards).alias("shard"))

    def answer(documents: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64))]
        documents, queries = documents.sort_by("id"), queries.combine_chunks()
        if len(documents) and len(queries):
            asked, first, place = np.unique(queries["term"].to_numpy(), return_index=True, return_inverse=True)
            weights = queries["weight"].to_numpy()[first]
            lists = documents["terms"].combine_chunks()
            term, times = lists.flatten().to_numpy(), documents["times"].combine_chunks().flatten().to_numpy()
            document = np.repeat(np.arange(len(documents)), lists.value_lengths().to_numpy())
            own = np.searchsorted(asked, term).clip(max=len(asked) - 1)
            real = asked[own] == term
            own, times, document = own[real], times[real], document[real]
            longer = 10 + 90 * documents["n"].to_numpy() * total // length
            impact = weights[own] * (1_000_000_000 * times // (1000 * times + 8 * longer[document]))
            shard = Postings(own, document, impact, len(asked), len(documents))
            items = queries["item"].combine_chunks().dictionary_encode().indices.to_numpy()
            order = np.lexsort((place, -weights[place], items))
            for rows in np.split(order, np.flatnonzero(np.diff(items[order])) + 1):
                found, score = shard.search(place[rows].tolist(), k)
                out.append((np.full(len(found), rows[0]), found, score))
        i, j, score = (np.concatenate(c) for c in zip(*out))
        return pa.table({"item": queries["item"].take(pa.array(i)), "id": documents["id"].take(pa.array(j)), "score": pa.array(score)})

    found = dealt.groupBy("shard", "strip").cogroup(asking.groupBy("shard", "strip")).applyInArrow(
        answer, f"item {asked.schema['item'].dataType.simpleString()}, id {kind}, score long")
    ranked = top_k_per_group(found, ["item"], [F.desc("score"), F.asc_nulls_last("id")], k, "rank")
    return ranked.select(F.col("item").alias(query), F.col("rank").cast("int"), F.col("id").alias(key), "score")
