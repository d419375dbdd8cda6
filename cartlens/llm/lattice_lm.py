"""Text likelihood under a subword lattice.

Each word is a lattice of all its segmentations into pieces of an existing
subword vocabulary. A forward recursion in log space sums the probability of
every segmentation, so the score is the word's marginal probability, not that
of one segmentation. Piece probabilities are learned from the training texts, and a
word seen there is also a piece of its own, which takes part in the sum with
its discounted share of all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import keys, mix, per_text, slices, split_words
from cartlens.session import work_root

COMMON_WORDS = 2_000_000  # bound on the words whose counts every task holds; the others are joined
LONGEST_PIECE = 16
SMOOTHING = 0.5
SLICE_BYTES = 3_000_000  # text scored at once
BLANK = "▁"  # stands before a word's first letter in the vocabulary
_FILTER = np.uint64((1 << 20) - 1)


class Lattice:
    """Piece probabilities of a vocabulary, and the words' sums over them."""

    def __init__(self, pieces: list[str], log_probs: np.ndarray):
        chars = {p: lp for p, lp in zip(pieces, log_probs) if len(p) <= LONGEST_PIECE and not _byte(p)}
        lengths = np.array([len(p) for p in chars])
        first = np.cumsum(lengths) - lengths
        runs = self._hash(np.frombuffer("".join(chars).encode("utf-32-le"), np.uint32))
        hashes = np.zeros(len(chars), np.uint64)
        self.begun = np.zeros(int(_FILTER) + 1, bool)  # beginnings of longer pieces
        for n, run in enumerate(runs, start=1):
            hashes[lengths == n] = run[first[lengths == n]]
            self.begun[run[first[lengths > n]] & _FILTER] = True
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(chars.values()))[order]
        self.present = np.zeros(int(_FILTER) + 1, bool)
        self.present[self.hashes & _FILTER] = True
        self.bytes = {_byte(p): lp for p, lp in zip(pieces, log_probs) if _byte(p)}

    @staticmethod
    def _hash(chars: np.ndarray) -> list[np.ndarray]:
        """For each length up to the longest piece, the hash of the run that begins at each letter."""
        out, run = [], np.zeros(len(chars), np.uint64)
        for n, key in enumerate(keys(LONGEST_PIECE, seed=4)):
            run = run[: max(0, len(chars) - n)] + (chars[n:].astype(np.uint64) + np.uint64(1)) * (key | np.uint64(1))
            out.append(mix(run))
        return out

    def _spelled(self, chars: np.ndarray) -> np.ndarray:
        """Log probability of each letter written as its bytes."""
        letters, place = np.unique(chars, return_inverse=True)
        return np.array([sum(self.bytes[f"<0x{b:02X}>"] for b in chr(c).encode("utf-8", "replace")) for c in letters])[place]

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, its leading blank included."""
        if not words:
            return np.zeros(0)
        lengths = np.array([len(w) + 1 for w in words])
        first = np.cumsum(lengths) - lengths
        chars = np.frombuffer("".join(BLANK + w for w in words).encode("utf-32-le", "replace"), np.uint32)
        word = np.repeat(np.arange(len(words)), lengths)
        end = np.repeat(first + lengths, lengths)

        # Every piece in the text, as its first letter, its length and its score.
        start, run, arcs = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        for n, key in enumerate(keys(LONGEST_PIECE, seed=4)):
            run = run + (chars[start + n].astype(np.uint64) + np.uint64(1)) * (key | np.uint64(1))
            hashed = mix(run)
            at = np.flatnonzero(self.present[hashed & _FILTER])
            row = np.minimum(np.searchsorted(self.hashes, hashed[at]), len(self.hashes) - 1)
            same = self.hashes[row] == hashed[at]
            at, score = at[same], self.scores[row[same]]
            if n == 0:  # any letter may be written as its bytes
                spelled = self._spelled(chars)
                spelled[at] = np.logaddexp(spelled[at], score)
                at, score = start, spelled
            arcs.append((start[at], np.full(len(at), n + 1), score))
            longer = self.begun[hashed & _FILTER] & (start + n + 1 < end[start])
            start, run = start[longer], run[longer]
        start, size, score = (np.concatenate(parts) for parts in zip(*arcs))

        # Forward recursion, one letter further in all words at a time. A word of
        # n letters has n + 1 places in ``total``, the first for its beginning.
        reached = start + size - first[word[start]]
        order = np.lexsort((start + size, reached))
        source, score = (start + word[start])[order], score[order]
        target = source + size[order]
        steps = np.searchsorted(reached[order], np.arange(1, lengths.max() + 2))
        total = np.zeros(len(chars) + len(words))
        for a, b in zip(steps[:-1], steps[1:]):
            paths, to = total[source[a:b]] + score[a:b], target[a:b]
            new = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
            top = np.maximum.reduceat(paths, new)
            shares = np.exp(paths - np.repeat(top, np.diff(np.append(new, b - a))))
            total[to[new]] = top + np.log(np.add.reduceat(shares, new))
        return total[first + lengths + np.arange(len(words))]


def _byte(piece: str) -> str:
    return piece if len(piece) == 6 and piece.startswith("<0x") else ""


@dataclass(frozen=True)
class LatticeModel:
    counts: DataFrame  # every training word with its count n and lattice score
    tokens: int  # training tokens, one end for each text included
    distinct: int  # distinct training tokens, the end included
    texts: int
    common: Broadcast  # the frequent words with their counts and lattice scores
    discount: float  # taken off each word's count and left to its segmentations
    lattice: Broadcast  # pieces and their log probabilities


def _count_words(texts: DataFrame, text: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words = split_words(part)
                yield pa.record_batch({"word": words.distinct, "n": np.bincount(words.codes, minlength=len(words.distinct))})

    return texts.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_lattice(texts: DataFrame, vocabulary: str, text: str = "text") -> LatticeModel:
    """Learn from ``texts``; NULL counts as empty. ``vocabulary``: path of a
    SentencePiece model with byte pieces, of which only the pieces are used.

    Words are counted over all texts. Each distinct word's pieces count once,
    because segmentations matter most for words not seen before.
    """
    from sentencepiece import SentencePieceProcessor

    spark = texts.sparkSession
    work_root(spark)
    proto = bytes(spark.read.format("binaryFile").load(vocabulary).select("content").first()[0])
    counts = _count_words(texts, text).checkpoint()
    number = texts.count()
    words, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    least = words // COMMON_WORDS + 1
    model = spark.sparkContext.broadcast(proto)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SentencePieceProcessor(model_proto=model.value)
        used = np.zeros(encoder.get_piece_size())
        for batch in batches:
            ids = encoder.encode(batch["word"].to_pylist())
            used += np.bincount(np.fromiter((i for own in ids for i in own), np.int64), minlength=len(used))
        at = np.flatnonzero(used)
        yield pa.record_batch({"piece": at, "n": used[at]})

    encoder = SentencePieceProcessor(model_proto=proto)
    used = np.full(encoder.get_piece_size(), SMOOTHING)
    for piece, n in counts.mapInArrow(segment, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
        used[piece] += n
    pieces = [encoder.id_to_piece(i) for i in range(len(used))]
    lattice = spark.sparkContext.broadcast((pieces, np.log(used / used.sum())))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Lattice(*lattice.value)
        for batch in batches:
            scores = table.log_probability(batch["word"].to_pylist()) / np.log(10)
            yield pa.record_batch({"word": batch["word"], "n": batch["n"], "lattice": scores})

    counts = counts.mapInArrow(weigh, "word string, n long, lattice double").checkpoint()
    common = counts.where(F.col("n") >= least).toArrow().combine_chunks()
    return LatticeModel(counts, words + number, distinct + (number > 0), number, spark.sparkContext.broadcast(common),
                        min(0.9, max(0.1, once / (once + 2 * twice))) if once else SMOOTHING, lattice)


def score_texts(texts: DataFrame, model: LatticeModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``texts`` with n_tokens, n_known (tokens seen in training), base_score
    and score, both log10 probabilities of the whole text and its end.

    ``keep`` names the columns that stay beside them, by default all. They go
    through a shuffle with the scores, so leave long texts out where only the
    scores are wanted.

    The base score is that of single words with smoothed counts. A NULL or
    empty text has one token, its end.
    """
    common, lattice = model.common, model.lattice
    unit = model.tokens + SMOOTHING * (model.distinct + 1)
    ends, discount = model.texts, model.discount
    total = max(1, model.tokens)
    left = (discount * (model.distinct - 1) + (model.distinct == 0)) / total or 1 / total

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double, rare array<struct<word: string, n: long>>")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, uses, weighed = (common.value[c].combine_chunks() for c in ("word", "n", "lattice"))
        uses, weighed = uses.to_numpy(), weighed.to_numpy()
        for column in columns:
            parts = []
            for part in slices(column, SLICE_BYTES) if len(column) else ():
                words = split_words(part)
                row = pc.index_in(words.distinct, known)
                listed = pc.is_valid(row).to_numpy(zero_copy_only=False)
                n = np.where(listed, uses[pc.fill_null(row, 0).to_numpy()] if len(uses) else 0, 0)
                sums = np.where(listed, weighed[pc.fill_null(row, 0).to_numpy()] if len(uses) else 0.0, 0.0)
                whole = np.where(listed, np.log10(np.maximum(n - discount, 1e-9) / total + left * 10**sums), 0)
                base = np.where(listed, np.log10((n + 0.5) / unit), 0)
                # The other words of each text, each once with its number of uses there.
                rare = np.flatnonzero(~listed[words.codes])
                owner = np.repeat(np.arange(len(part)), words.counts)[rare]
                pairs, times = np.unique(owner * len(words.distinct) + words.codes[rare], return_counts=True)
                where = np.searchsorted(pairs // max(1, len(words.distinct)), np.arange(len(part) + 1))
                entries = pa.StructArray.from_arrays(
                    [words.distinct.take(pa.array(pairs % max(1, len(words.distinct)))), pa.array(times.astype(np.int64))], ["word", "n"])
                parts.append(pa.StructArray.from_arrays([
                    pa.array(words.counts + 1),
                    pa.array(per_text(listed[words.codes].astype(np.int64), words.starts) + (ends > 0)),
                    pa.array(per_text(base[words.codes], words.starts) + np.log10((ends + 0.5) / unit)),
                    pa.array(per_text(whole[words.codes], words.starts) + np.log10(max(ends, SMOOTHING) / total)),
                    pa.ListArray.from_arrays(pa.array(where.astype(np.int32)), entries),
                ], ["n_tokens", "n_known", "base_score", "score", "rare"]))
            yield pa.concat_arrays(parts)

    new = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in (texts.columns if keep is None else keep) if c not in new]
    measured = texts.withColumns({"_text": F.monotonically_increasing_id(), "_m": measure(F.col(text))})
    # One row for the text itself and one for each rare word, which carries no other column.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("n")))
    rows = measured.select("_text", F.struct(*(F.col(f"`{c}`") for c in kept), *(F.col(f"_m.{c}") for c in new)).alias("_own"),
                           F.explode(F.concat(itself, "_m.rare")).alias("_word"))
    rows = rows.select("_text", F.when(F.col("_word.word").isNull(), F.col("_own")).alias("_own"), F.col("_word.n").alias("_times"),
                       # No word has white space, so the text's own row meets none and such rows spread over all tasks.
                       F.coalesce("_word.word", F.concat(F.lit("\n"), F.col("_text"))).alias("word"))

    @F.arrow_udf("double")
    def weigh_unseen(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = Lattice(*lattice.value)
        for column in columns:
            coded = column.dictionary_encode()
            scores = pa.array(table.log_probability(coded.dictionary.to_pylist()) / np.log(10), pa.float64())
            yield scores.take(coded.indices)

    joined = rows.join(model.counts, "word", "left")
    unseen = F.when(F.col("n").isNull() & (F.col("_times") > 0), F.col("word"))
    joined = joined.withColumn("lattice", F.coalesce("lattice", weigh_unseen(unseen)))
    subwords = F.col("lattice") + F.lit(float(np.log10(left)))
    marginal = F.when(F.col("n") > 0, F.log10((F.col("n") - discount) / total + F.pow(F.lit(10.0), subwords))).otherwise(subwords)
    gathered = joined.groupBy("_text").agg(
        F.first("_own", ignorenulls=True).alias("_own"),
        F.sum(F.when(F.col("n") > 0, F.col("_times")).otherwise(0)).alias("_known"),
        F.sum(F.col("_times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(unit))).alias("_base"),
        F.sum(F.when(F.col("_times") > 0, F.col("_times") * marginal).otherwise(0)).alias("_score"),
    )
    return gathered.select(*(F.col("_own").getField(c).alias(c) for c in kept), F.col("_own.n_tokens"),
                           (F.col("_own.n_known") + F.col("_known")).alias("n_known"),
                           (F.col("_own.base_score") + F.col("_base")).alias("base_score"), (F.col("_own.score") + F.col("_score")).alias("score"))
