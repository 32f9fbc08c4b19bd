"""Finds words that differ from a far more frequent word by one letter.

Words are arranged in a trie by how often they hold each group of letters: one
level per group, one branch per count.  One inserted, deleted or replaced letter
raises at most one count by one and lowers at most one by one.  So the search for
a word's neighbours walks the trie depth first with one surplus and one deficit
to spend; words in the leaves it reaches are compared letter by letter.

The upper levels of the trie deal words to tasks.  A word is placed in the subtree of
its own counts and looked up in all others within reach; as nearness goes both
ways, each pair of subtrees is searched from one side only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.texts import stored

MIN_LETTERS = 7
MIN_COUNT = 2
TIMES_MORE_FREQUENT = 10
#: Levels of the trie; all other letters make up a last one.
LETTER_GROUPS = ("e", "n", "t", "a", "i", "o", "h", "r", "s", "u", "l", "c", "d", "fgbm", "pwvy")
SUBTREE_WORDS = 20_000
_LEAF_WORDS = 48
_LOOKUPS = 1 << 17
_MOST = 15  # higher counts share a branch when words are dealt
_BASE = _MOST + 3
_TASK_WORDS = 500_000
_PART_CHARS = 1 << 22

# Latin-1 has one byte for each of these letters, so runs are found in bytes
_RUN = re.compile(rb"[a-z\xc0-\xff]+")
_BREAK = re.compile(rb"[^a-z\xc0-\xff]")
_LOWER = bytes(c + 32 if ord("A") <= c <= ord("Z") else c for c in range(256))


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """Runs of A to Z and U+00C0 to U+00FF in Latin-1, with A to Z in lower
    case; those of a very long text come in several lists."""
    letters = text.encode("latin-1", "replace").translate(_LOWER)
    start = 0
    while len(letters) - start > _PART_CHARS and (cut := _BREAK.search(letters, start + _PART_CHARS)):
        yield _RUN.findall(letters, start, cut.start())
        start = cut.end()
    yield _RUN.findall(letters, start)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for each different run
    of at least ``min_letters`` letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for runs in letter_runs(text or ""):
                    found.update(runs)
            if len(found) > _TASK_WORDS:
                yield table(found)
                found.clear()
        yield table(found)

    def table(found: Counter[bytes]) -> pa.RecordBatch:
        kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_letters]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
            names=["word", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word, one column per level of the trie."""
    levels = len(LETTER_GROUPS) + 1
    level = np.full(256, levels - 1)
    for i, letters in enumerate(LETTER_GROUPS):
        level[[ord(c) for c in letters]] = i
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    own = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    column = np.where(codes < 256, level[np.minimum(codes, 255)], levels - 1)
    return np.bincount(own * levels + column, minlength=len(words) * levels).reshape(-1, levels)


def _subtree(counts: np.ndarray) -> np.ndarray:
    """A number for each row of upper counts; all that differ have their own."""
    return (np.minimum(counts, _MOST) + 1) @ (_BASE ** np.arange(counts.shape[1], dtype=np.int64)[::-1])


def _within_reach(depth: int) -> np.ndarray:
    """What to add to a subtree's number for each later one within reach."""
    units = [0, *(_BASE ** np.arange(depth, dtype=np.int64)).tolist()]
    return np.array(sorted({up - down for up, down in product(units, units) if up > down}), np.int64)


def _deal(words: DataFrame, depth: int, lookups: bool) -> DataFrame:
    """``subtree``, ``placed``, ``word`` and ``n``: each word where it stands
    and, with ``lookups``, also where it is looked up."""
    steps = np.concatenate(([0], _within_reach(depth))) if lookups else np.zeros(1, np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _subtree(letter_counts(batch.column(0).to_pylist())[:, :depth])
            rows = np.tile(np.arange(batch.num_rows), len(steps))
            yield pa.RecordBatch.from_arrays(
                [pa.array((own + steps[:, None]).ravel()), pa.array(np.repeat(steps == 0, len(own))),
                 *(c.take(pa.array(rows)) for c in batch.columns)],
                names=["subtree", "placed", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "subtree long, placed boolean, word string, n long")


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class _Words:
    """Words in the order of the trie's leaves, with what they found so far."""

    def __init__(self, words: list[str], counts: list[int], kept_letters: int, marks: dict[str, int]) -> None:
        vectors = letter_counts(words)
        order = np.lexsort(vectors.T[::-1])
        self.vectors = vectors[order]
        self.words = [words[i] for i in order]
        self.counts = [counts[i] for i in order]
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))[order]
        # one changed letter leaves either end as it is
        self.heads, self.tails = (
            np.fromiter((marks.setdefault(w, len(marks)) for w in ends), np.int64, len(words))
            for ends in ([w[:kept_letters] for w in self.words],
                         [w[len(w) - kept_letters:] for w in self.words]))
        self.near: dict[int, tuple[int, int, str]] = {}

    def note(self, at: int, n: int, word: str) -> None:
        """One more neighbour; the most frequent and then first one is kept."""
        total, least, form = self.near.get(at, (0, 1, ""))
        self.near[at] = (total + 1, *min((least, form), (-n, word)))


def _search(trie: _Words, sought: _Words) -> None:
    """Notes all neighbours between the two; each pair once if they are one."""
    same = trie is sought
    everyone = np.arange(len(sought.words))
    free = np.ones(len(everyone), bool)
    stack = [(0, len(trie.words), 0, everyone, free, free)]
    levels = trie.vectors.shape[1]
    while stack:
        begin, end, level, seekers, surplus, deficit = stack.pop()
        if end - begin <= _LEAF_WORDS or level == levels:
            _compare(trie, begin, end, sought, seekers, same)
            continue
        column = trie.vectors[begin:end, level]
        edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), end - begin]
        own = sought.vectors[seekers, level]
        for a, b in zip(edges, edges[1:], strict=False):
            more = column[a] - own
            kept = np.flatnonzero((more == 0) | ((more == 1) & surplus) | ((more == -1) & deficit))
            if len(kept):
                spent = more[kept]
                stack.append((begin + a, begin + b, level + 1, seekers[kept],
                              surplus[kept] & (spent != 1), deficit[kept] & (spent != -1)))


def _compare(trie: _Words, begin: int, end: int, sought: _Words, seekers: np.ndarray, same: bool) -> None:
    """Compares the words of a leaf with those that reached it, block by block."""
    leaf = np.arange(begin, end)
    for at in range(0, len(leaf), _LEAF_WORDS):
        own = leaf[at:at + _LEAF_WORDS, None]
        alike = (trie.heads[own] == sought.heads[seekers]) | (trie.tails[own] == sought.tails[seekers])
        alike &= np.abs(trie.sizes[own] - sought.sizes[seekers]) <= 1
        if same:
            alike &= own < seekers
        places, others = np.nonzero(alike)
        for i, j in zip(own[places, 0].tolist(), seekers[others].tolist(), strict=True):
            a, b = trie.words[i], sought.words[j]
            if one_letter_apart(a, b):
                trie.note(i, sought.counts[j], b)
                sought.note(j, trie.counts[i], a)


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS,
               subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """``word``, ``n_near`` (how many of ``words`` are one letter apart from it),
    and ``form`` and ``form_n``: the most frequent of them, the first in
    code-point order if several are.  Words without neighbours have no row.

    ``words`` is a stored table of different words (``word``, ``n``) of at least
    ``min_letters`` letters.  The trie is dealt by as many levels as it takes to
    leave at most ``subtree_words`` in a subtree; where all levels don't, the
    subtree's words are cut into slices and looked up in each.
    """
    kept_letters = (min_letters - 1) // 2
    for depth in range(3, len(LETTER_GROUPS) + 2):
        sizes = _deal(words, depth, lookups=False).groupBy("subtree").agg(F.count("*").alias("held"))
        if (sizes.agg(F.max("held")).first()[0] or 0) <= subtree_words:
            break
    sizes = sizes.select("subtree", F.ceil(F.col("held") / subtree_words).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int")
    last = F.when(F.col("placed"), own).otherwise(F.col("slices") - 1)
    dealt = (_deal(words, depth, lookups=True).join(stored(sizes, "subtrees"), "subtree")
             .select("subtree", "placed", "word", "n", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), last)).alias("slice"))
             .select("subtree", "slice", (F.col("placed") & (F.col("slice") == F.col("own"))).alias("placed"),
                     "word", "n"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtree, trie, marks = None, None, {}
        placed: list[tuple[str, int]] = []
        sought: list[tuple[str, int]] = []

        def look_up() -> Iterator[pa.RecordBatch]:
            nonlocal trie
            if trie is None and placed:
                trie = _Words(*map(list, zip(*placed, strict=True)), kept_letters, marks)
                _search(trie, trie)
            if trie is not None and sought:
                others = _Words(*map(list, zip(*sought, strict=True)), kept_letters, marks)
                _search(trie, others)
                yield from table(others)
            sought.clear()

        def finish() -> Iterator[pa.RecordBatch]:
            nonlocal trie
            yield from look_up()
            if trie is not None:
                yield from table(trie)
            trie = None
            placed.clear()
            marks.clear()

        for batch in batches:
            for *key, is_placed, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != subtree:
                    yield from finish()
                    subtree = key
                (placed if is_placed else sought).append((word, n))
                if len(sought) >= _LOOKUPS:
                    yield from look_up()
        yield from finish()

    def table(words: _Words) -> Iterator[pa.RecordBatch]:
        if words.near:
            totals, least, forms = zip(*words.near.values(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.words[i] for i in words.near]), pa.array(totals, pa.int64()),
                 pa.array(least, pa.int64()), pa.array(forms)], names=["word", "n_near", "least", "form"])

    found = (dealt.repartition("subtree", "slice")
             .sortWithinPartitions("subtree", "slice", F.desc("placed"))
             .mapInArrow(search, "word string, n_near long, least long, form string"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("least", "form")).alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.least")).alias("form_n")))


def _roots(linked: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.  A form is
    far more frequent than its word, so there are no circles and few steps;
    each round doubles the steps taken."""
    roots = stored(linked.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = roots.join(further, "root", "left")
        if stepped.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = stored(stepped.select("word", F.coalesce("further", "root").alias("root")), "roots")


def variants(words: DataFrame, times: int = TIMES_MORE_FREQUENT, min_letters: int = MIN_LETTERS,
             subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for each row
    of ``words``: its form is the most frequent word one letter apart (ties: the
    first in code-point order), if that is at least ``times`` as frequent, else
    NULL; its root is where the forms lead, or itself."""
    near = near_words(words, min_letters, subtree_words)
    frequent = F.col("form_n") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        *[F.when(frequent, F.col(c)).alias(c) for c in ("form", "form_n")]), "near-words")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      **settings) -> DataFrame:
    """:func:`variants` of the words of all texts (runs of Latin letters, A to Z
    in lower case) that have ``min_letters`` and occur ``min_count`` times.
    NULL texts have none."""
    words = stored(count_words(docs, min_letters).filter(F.col("n") >= min_count), "words")
    return variants(words, min_letters=min_letters, **settings)
