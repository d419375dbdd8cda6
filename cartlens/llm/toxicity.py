"""Toxicity scores from a learned lexicon of insults.

The lexicon is a trie. Levenshtein automata of all its terms are followed
through it together, one letter of a word at a time, so misspelled terms are
found and most other words are given up after two or three letters. Around
each hit a window of text tells whether the term is quoted or used. Quoted
uses don't speak against a term either when the lexicon is learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import Words, mix, per_text, slices, split_letters, word_hashes

SAMPLE_TEXTS = 20_000  # labelled texts, in expectation, that the model is learned from
MAX_TERMS = 20_000
LEAST_PRECISION = 0.8
LEAST_EVIDENCE = 3.0  # natural log of how much rarer than chance a term's use must be, over all words tried
FUZZY_LENGTH = 5  # shorter terms must be spelled right
MISSPELLED = 0.8  # of a use of the term is what a misspelled use counts
WINDOW = 40  # letters on either side that can show a quotation
_CUE = r"\b(?:said|says|wrote|writes|called|calls|quote[sd]?|the (?:word|term|phrase))\b"
_CUES, _WORD = re.compile(_CUE + r"[^.!?\n]*$"), re.compile(r"[^\W_]+")
_SIGN = re.compile(rf"[\"“„«‘]|{_CUE}")  # what every quotation has before it
_OPEN, _CLOSE = re.compile(r"[\"“„«‘][^\"“”„«»\n]*$"), re.compile(r"^[^\"“”„«»\n]*[\"”“»’]")


class MisspellingAutomaton:
    """Says for a word which kind of term it is: 0 none, 1 a term as spelled,
    2 one edit away from a term of ``FUZZY_LENGTH`` letters or more.

    A state is the set of trie nodes that can be reached, each with its least
    number of edits. States are made when a word first needs them.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, bool] = {}  # node: whether the term may be misspelled
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = len(term) >= FUZZY_LENGTH
        self.states: dict[tuple, int] = {(): 0}
        self.reached: list[tuple] = [()]
        self.moves: list[dict[str, int]] = [{}]
        self.kinds: list[int] = [0]
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        for node, edits in list(reached.items()):
            if edits == 0:  # a letter of the term is missing in the word
                for child in self.children[node].values():
                    reached.setdefault(child, 1)
        key = tuple(sorted(reached.items()))
        if key not in self.states:
            self.states[key] = len(self.moves)
            self.moves.append({})
            self.reached.append(key)
            ends = [(e, self.ends[n]) for n, e in key if n in self.ends]
            self.kinds.append(1 if any(e == 0 for e, _ in ends) else 2 if any(fuzzy for _, fuzzy in ends) else 0)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.reached[state]:
            steps = [(self.children[node][letter], edits)] if letter in self.children[node] else []
            if edits == 0:  # a letter too many, or another letter
                steps += [(node, 1), *((child, 1) for child in self.children[node].values())]
            for to, cost in steps:
                reached[to] = min(cost, reached.get(to, 9))
        return self._state(reached)

    def kind(self, word: str) -> int:
        state = self.start
        for letter in word:
            to = self.moves[state].get(letter)
            if to is None:
                to = self.moves[state][letter] = self._step(state, letter)
            if not to:
                return 0
            state = to
        return self.kinds[state]


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str] = field(default_factory=list)
    ordinary: frozenset[str] = frozenset()  # words of clean texts that look like misspelled terms
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0, 0.0)  # base, any term used, any quoted, terms used


def _quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    return bool(_OPEN.search(before) and _CLOSE.search(after) or _CUES.search(before))


def _split_quotes(text: str) -> tuple[str, str]:
    """The text without its quoted words, and the quoted words."""
    rest, quoted, at = [], [], 0
    for sign in _SIGN.finditer(text):
        for word in _WORD.finditer(text, max(at, sign.end())):
            if word.start() > sign.start() + WINDOW:
                break
            if _quoted(text, *word.span()):
                rest.append(text[at : word.start()])
                quoted.append(word[0])
                at = word.end()
    return "".join([*rest, text[at:]]), " ".join(quoted)


def _features(texts: pa.Array, automaton: MisspellingAutomaton, ordinary: frozenset[str]) -> np.ndarray:
    """One row for each text: the model's inputs, the constant first."""
    words = split_letters(texts)
    spelled = words.distinct.to_pylist()
    kinds = np.fromiter(map(automaton.kind, spelled), np.int64, len(spelled))
    for code in np.flatnonzero(kinds == 2):
        if spelled[code] in ordinary:
            kinds[code] = 0
    out = np.zeros((len(texts), 4))
    out[:, 0] = 1
    hit = kinds[words.codes]
    for i in np.flatnonzero(per_text(hit > 0, words.starts)):
        text = texts[int(i)].as_py().lower()
        own = np.unique(words.codes[words.starts[i] : words.starts[i + 1]])
        used = fuzzy = quoted = 0
        for code in own[kinds[own] > 0]:
            for m in re.finditer(rf"(?<![^\W_]){re.escape(spelled[code])}(?![^\W_])", text):
                if _quoted(text, *m.span()):
                    quoted += 1
                elif kinds[code] == 1:
                    used += 1
                else:
                    fuzzy += 1
        out[i, 1:] = 1 if used else MISSPELLED * (fuzzy > 0), quoted > 0, np.log1p(used + MISSPELLED * fuzzy)
    return out


def _contexts(words: Words) -> np.ndarray:
    """A number for each word's pair of neighbours within the text."""
    hashes = word_hashes(words.distinct)[words.codes]
    before, after = np.zeros_like(hashes), np.zeros_like(hashes)
    before[1:], after[:-1] = hashes[:-1], hashes[1:]
    before[words.starts[:-1][words.counts > 0]] = 0
    after[words.starts[1:][words.counts > 0] - 1] = 0
    return mix(before * np.uint64(3) + after).view(np.int64)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Newton steps to the ridge-penalised maximum likelihood."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def _lexicon(by_word: DataFrame) -> tuple[list[str], frozenset[str]]:
    """The terms, and the words of clean texts that are one edit from a term.

    by_word: for each word its uses in toxic and in clean texts, ``used`` and
    ``clean`` without and ``all_used`` and ``all_clean`` with the quoted ones.
    """
    total = by_word.agg(F.count("*").alias("words"), *(F.sum(c).alias(c) for c in by_word.columns[1:])).first()
    if not total.all_used:
        return [], frozenset()

    def share(used: str, clean: str) -> Column:
        return F.col(used) / F.greatest(F.col(used) + F.col(clean), F.lit(1))

    def telling(used: str, clean: str) -> Column:
        chance, own = max(total[used], 1) / (total[used] + total[clean] + 1), share(used, clean)
        surprise = F.col(used) * F.log(own / chance) + F.when(own < 1, F.col(clean) * F.log((1 - own) / (1 - chance))).otherwise(0)
        return (F.col(used) > 0) & (own >= LEAST_PRECISION) & (surprise >= float(np.log(total.words)) + LEAST_EVIDENCE)

    # A term may be one that clean texts only quote, or one that toxic texts mostly quote.
    found = by_word.where((telling("used", "clean") | telling("all_used", "all_clean")) & (F.length("word") > 2))
    terms = [r[0] for r in found.orderBy(F.desc("all_used"), "word").limit(MAX_TERMS).select("word").collect()]

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = MisspellingAutomaton(terms)
        for batch in batches:
            yield batch.filter(pa.array([automaton.kind(w) == 2 for w in batch["word"].to_pylist()], pa.bool_()))

    clean = by_word.where((F.col("clean") > 0) & (share("used", "clean") < LEAST_PRECISION)).select("word")
    return terms, frozenset(r[0] for r in clean.mapInArrow(alike, "word string").collect()) if terms else frozenset()


def fit_toxicity(texts: DataFrame, text: str = "text", toxic: str = "toxic", sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn terms and weights from labelled ``texts`` (``toxic``: 1 or 0).

    sample: about how many texts are used, drawn by a hash of the text. Rows
    with a NULL label don't count. Without any term the model keeps its
    default weights and every score is low.
    """
    known = texts.where(F.col(toxic).isNotNull()).select(F.coalesce(text, F.lit("")).alias("text"), F.col(toxic).cast("long").alias("toxic"))
    rows = known.count()
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < min(1.0, sample / max(rows, 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                toxic = batch["toxic"].slice(at, len(part)).to_numpy(zero_copy_only=False) > 0
                at += len(part)
                part = pc.utf8_lower(part)
                signs = np.flatnonzero(pc.match_substring_regex(part, _SIGN.pattern).to_numpy(zero_copy_only=False))
                split = [_split_quotes(part[int(i)].as_py()) for i in signs]
                texts = part.to_pylist()
                for i, (rest, _) in zip(signs, split):
                    texts[i] = rest
                for quoted, own, label in ((False, texts, toxic), (True, [q for _, q in split], toxic[signs])):
                    words = split_letters(pa.array(own, pa.string()))
                    context = _contexts(words)
                    bad = np.repeat(label, words.counts)
                    use = mix(words.codes.astype(np.uint64) * np.uint64(2) + bad + np.uint64(1)) + context.view(np.uint64)
                    first = np.unique(use, return_index=True)[1]
                    yield pa.record_batch({"word": words.distinct.take(pa.array(words.codes[first])), "context": context[first],
                                           "toxic": pa.array(bad[first]), "quoted": pa.array(np.full(len(first), quoted))})

    # Uses count by neighbourhood, so copies of one text count once.
    seen = drawn.mapInArrow(count, "word string, context long, toxic boolean, quoted boolean").distinct()
    by_word = seen.groupBy("word").agg(
        F.count_if(F.col("toxic") & ~F.col("quoted")).alias("used"), F.count_if(~F.col("toxic") & ~F.col("quoted")).alias("clean"),
        F.count_if("toxic").alias("all_used"), F.count_if(~F.col("toxic")).alias("all_clean")).persist()
    try:
        terms, ordinary = _lexicon(by_word)
    finally:
        by_word.unpersist()
    if not terms:
        return ToxicityModel()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = MisspellingAutomaton(terms)
        for batch in batches:
            parts = [_features(part, automaton, ordinary) for part in slices(batch["text"])] if len(batch) else [np.zeros((0, 4))]
            yield pa.record_batch({**{f"x{i}": c for i, c in enumerate(np.concatenate(parts).T)}, "y": batch["toxic"]})

    # Texts with the same inputs and label are counted together: few rows.
    inputs = [f"x{i}" for i in range(4)]
    table = drawn.mapInArrow(measure, ", ".join(f"{c} double" for c in inputs) + ", y long").groupBy(*inputs, "y").count().toArrow().to_pandas()
    repeated = table.loc[table.index.repeat(table["count"])]
    return ToxicityModel(terms, ordinary, tuple(_logistic(repeated[inputs].to_numpy(), (repeated["y"] > 0).to_numpy())))


def score_toxicity(texts: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``texts`` with ``toxicity``, from 0 to 1. Whole texts are read. A NULL
    or empty text scores as one without any term."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = MisspellingAutomaton(shared.value.terms)
        for column in columns:
            parts = [_features(part, automaton, shared.value.ordinary) @ np.array(shared.value.weights) for part in slices(column)] if len(column) else [np.zeros(0)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30))))

    return texts.withColumn("toxicity", score(F.col(text)))
