"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that disguised spellings match: letters of other
alphabets that look Latin, digits and signs that stand for letters, accents
and full-width forms.  An Aho-Corasick automaton finds all lexicon terms at
the beginnings of words in one pass.  Terms inside an exception phrase don't
count.  The sum of the weights is normalised by length and mapped to 0..1.

The lexicon is learned from labelled documents: beginnings of words that are
far more frequent in toxic ones, weighted by their log odds.  Exception phrases
are pairs of words around a term that clean documents hold more often.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.texts import stored

THRESHOLD = 0.7
SAMPLE_DOCUMENTS = 20_000
CANDIDATES = 50_000
TERM_CHARS = range(3, 11)
LEAST_WEIGHT = 3.0
_DOUBT = 1.5  # clean documents that are assumed to hold any term
_SAME_WORDS = 0.8
LEAST_PHRASE_DOCUMENTS = 3
# Harmless phrases that hold a word of abuse, known before learning.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "sore loser rule")

# Greek, Cyrillic and other letters by the Latin letter they resemble.
LOOKALIKES = {
    "a": "аαɑ", "b": "ьβ", "c": "сϲ", "d": "ԁ", "e": "еєε", "g": "ɡ", "h": "һ", "i": "іιı",
    "j": "ј", "k": "кκ", "l": "ӏ", "m": "м", "n": "пη", "o": "оοσ", "p": "рρ", "q": "ԛ",
    "r": "г", "s": "ѕ", "t": "тτ", "u": "υ", "v": "νѵ", "w": "ԝω", "x": "хχ", "y": "уγ", "z": "ᴢ",
}
# Digits and signs by the letter they stand for.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s"}


def _folding() -> dict[int, str]:
    table = {}
    for code in range(0x250):  # Latin letters without their accents, the rest as gaps
        plain = unicodedata.normalize("NFD", chr(code))[0].lower()
        table[code] = plain if plain.isalnum() else " "
    for code in range(0xFF01, 0xFF5F):  # full-width forms
        table[code] = table[code - 0xFEE0]
    table |= {ord(c): letter for letter, alike in LOOKALIKES.items() for c in alike}
    table |= dict.fromkeys([*range(0x300, 0x370), *range(0x200B, 0x2010), 0xAD], "")
    signs = {ord(c): letter for c, letter in SUBSTITUTES.items()}
    return table | signs | {c + 0xFEE0: letter for c, letter in signs.items()}


_FOLDED = _folding()


def fold(text: str) -> str:
    """Lower-case text with disguises undone and punctuation as spaces."""
    return text.lower().translate(_FOLDED)


@dataclass(frozen=True)
class Lexicon:
    """Weights by beginning of word; the score is a logistic function of the
    weight per word, on a log scale."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 2.0
    offset: float = -2.0

    def score(self, text: str) -> float:
        return self.probability(self.density(text))

    def density(self, text: str) -> float:
        """Log of the weight found per thousand words."""
        folded = f" {fold(text)} "
        finder = _automaton(self)
        if finder is None:
            return 0.0
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, weight) in finder.iter(folded):
            start = end - size + 1
            if weight < 0:
                excused.append((start, end))
            elif weight > best.get(start, 0):
                best[start] = weight
        if not best:
            return 0.0
        for start, end in excused:
            # the phrase's last space belongs to the next word
            for place in range(start, end):
                best.pop(place, None)
        return math.log1p(1_000 * sum(best.values()) / (len(folded.split()) + 20))

    def probability(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * density + self.offset))))

    def scores(self, text: Column) -> Column:
        """The score of each text; NULL counts as empty."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t or "") for t in texts], dtype="float64")

        return score(F.coalesce(text.cast("string"), F.lit("")))


@functools.lru_cache(4)
def _automaton(lexicon: Lexicon):
    import ahocorasick
    finder = ahocorasick.Automaton()
    for term, weight in lexicon.weights:
        finder.add_word(" " + term, (len(term) + 1, weight))
    for phrase in lexicon.exceptions:
        term = " " + fold(phrase) + " "
        finder.add_word(term, (len(term), -1.0))
    if not lexicon.weights:
        return None
    finder.make_automaton()
    return finder


def _terms(text: str) -> set[str]:
    """All beginnings of the text's words that could be terms."""
    return {word[:n] for word in set(fold(text).split()) for n in TERM_CHARS if len(word) >= n}


def _documents_with(docs: DataFrame, only: frozenset[str] | None) -> DataFrame:
    """``term`` and the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                terms = _terms(text or "")
                found.update(terms if only is None else terms & only)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
            names=["term", "documents"])

    return (docs.select("text").mapInArrow(count, "term string, documents long")
            .groupBy("term").agg(F.sum("documents").alias("documents")))


def _choose(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Terms by weight.  A term is as long as its toxic words agree, and a
    longer one is added only where it tells more than its beginning."""
    longest: dict[str, int] = {}
    for term, count in toxic.items():
        longest[term[:-1]] = max(longest.get(term[:-1], 0), count)
    chosen: dict[str, float] = {}
    for term in sorted(toxic, key=lambda t: (len(t), t)):
        if longest.get(term, 0) >= _SAME_WORDS * toxic[term]:
            continue
        weight = (math.log((toxic[term] + 0.5) / (n_toxic + 1))
                  - math.log((clean.get(term, 0) + _DOUBT) / (n_clean + 1)))
        known = max((chosen.get(term[:n], 0.0) for n in range(1, len(term))), default=0.0)
        if weight >= LEAST_WEIGHT and (not known or weight > known + 1):
            chosen[term] = round(weight, 4)
    return chosen


def _harmless_phrases(sample: DataFrame, terms: frozenset[str], n_toxic: int, n_clean: int) -> tuple[str, ...]:
    """Pairs of neighbouring words, one of them a term, that clean documents
    hold more often than toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for text, toxic in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                own = fold(text or "").split(" ")
                hits = [any(word[:n] in terms for n in TERM_CHARS) for word in own]
                found.update({(f"{a} {b}", toxic) for a, b, x, y in zip(own, own[1:], hits, hits[1:], strict=False)
                              if (x or y) and a and b})
        yield pa.RecordBatch.from_arrays(
            [pa.array([phrase for phrase, _ in found], pa.string()), pa.array([t for _, t in found], pa.int32()),
             pa.array(list(found.values()), pa.int64())], names=["phrase", "toxic", "documents"])

    def documents(toxic: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("documents"))), F.lit(0))

    counts = (sample.select("text", F.col("toxic").cast("int")).mapInArrow(
        count, "phrase string, toxic int, documents long").groupBy("phrase")
        .agg(documents(0).alias("clean"), documents(1).alias("abusive")))
    chosen = counts.filter((F.col("clean") >= LEAST_PHRASE_DOCUMENTS)
                           & (F.col("clean") * n_toxic > F.col("abusive") * n_clean))
    return tuple(r["phrase"] for r in chosen.orderBy(F.desc("clean"), "phrase").limit(CANDIDATES).collect())


def _fit(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit with a small penalty, both labels
    weighing the same."""
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    x = np.stack([density, np.ones_like(density)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        slope = x @ (share * (p - toxic)) + 1e-4 * w
        w -= np.linalg.solve((x * (share * p * (1 - p))) @ x.T + 1e-4 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Lexicon:
    """A lexicon from ``docs`` (``doc_id``, ``text``) and ``labels``
    (``doc_id``, ``toxic`` 0/1).

    At most ``sample_documents`` labelled ids are used, chosen by a hash.
    Without documents of both labels the lexicon is empty and scores are low.
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents))
    sample = stored(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                    .join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-sample")
    sizes = {bool(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon(())
    least = max(3, sizes[True] // 100)
    toxic = {r["term"]: r["documents"] for r in
             _documents_with(sample.filter("toxic = 1"), None).filter(F.col("documents") >= least)
             .orderBy(F.desc("documents"), "term").limit(CANDIDATES).collect()}
    clean = {r["term"]: r["documents"] for r in
             _documents_with(sample.filter("toxic = 0"), frozenset(toxic)).collect()}
    weights = _choose(toxic, clean, sizes[True], sizes[False])
    harmless = _harmless_phrases(sample, frozenset(weights), sizes[True], sizes[False])
    lexicon = Lexicon(tuple(sorted(weights.items())), (*EXCEPTIONS, *harmless))

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.density(t or "") for t in texts], dtype="float64")

    measured = np.array([(r[0], r[1]) for r in
                         sample.select(density("text"), F.col("toxic").cast("int")).collect()])
    slope, offset = _fit(measured[:, 0], measured[:, 1] == 1)
    return Lexicon(lexicon.weights, lexicon.exceptions, slope, offset)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: every third, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    return docs.select("doc_id", held_out().alias("held_out"),
                       lexicon.scores(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
