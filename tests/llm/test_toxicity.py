"""Toxicity: folding, exceptions, and accuracy on held-out documents."""

from __future__ import annotations

import math
import random

from tests.llm.rows import documents, words
from tierhouse.llm import toxicity
from tierhouse.llm.toxicity import Lexicon, fold

# Made-up words that stand for abuse.
ABUSE = ["blorgish", "snarfel", "quimble"]
LEXICON = Lexicon((("snarf", 5.0), ("snarfelling", 7.0), ("blorg", 4.0)), exceptions=("snarf net",))


def test_folding_undoes_disguises():
    assert fold("Ѕnаrf") == fold("5n4rf") == fold("ＳＮＡＲＦ") == fold("$n@rf") == "snarf"
    assert fold("Élan, x") == "elan  x"


def test_scores():
    text = " ".join(words(100, 1))
    assert LEXICON.density(text) == LEXICON.density("") == 0
    assert LEXICON.density(text + " 5narf") > 0
    assert LEXICON.density("xsnarf") == 0
    assert LEXICON.density(text + " snarf net") == 0 < LEXICON.density(text + " snarf nets")
    # longer texts need more of it
    assert LEXICON.density(text + " snarf") > LEXICON.density(text * 9 + " snarf")
    assert 0 <= LEXICON.score("snarf " * 1_000) <= 1
    assert 0 <= Lexicon(()).score("snarf") < toxicity.THRESHOLD


def labelled(count: int):
    pick = random.Random(3)
    texts, labels = {}, []
    for i in range(count):
        own = words(pick.randint(5, 200), i)
        toxic = i % 4 == 0
        if toxic:
            for _ in range(pick.randint(1, 4)):
                own.insert(pick.randint(0, len(own)), pick.choice(ABUSE))
        texts[i] = " ".join(own)
        labels.append((i, int(toxic)))
    return texts, labels


def test_held_out_accuracy(spark):
    texts, labels = labelled(900)
    docs = documents(spark, texts | {5_000: None, 5_001: ""}).selectExpr("*", "1 AS toxic", "2 AS score")
    marks = spark.createDataFrame([*labels, (None, 1), (7_000, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, marks.filter(~toxicity.held_out()))
    rows = toxicity.score_documents(docs, lexicon).collect()
    assert len(rows) == 902 and all(0 <= r.score <= 1 for r in rows)
    truth = dict(labels)
    kept = [r for r in rows if r.held_out and r.doc_id in truth]
    assert 250 < len(kept) < 350
    assert sum(r.predicted == truth[r.doc_id] for r in kept) / len(kept) > 0.98


def test_without_labels(spark):
    docs = documents(spark, {1: "a"})
    lexicon = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, lexicon).first().predicted == 0
    assert toxicity.score_documents(documents(spark, []), lexicon).count() == 0


def plain_density(lexicon: Lexicon, text: str) -> float:
    own = fold(text).split(" ")
    weights = [max((w for term, w in lexicon.weights if word.startswith(term)), default=0) for word in own]
    for phrase in lexicon.exceptions:
        size = len(phrase.split(" "))
        for i in range(len(own)):
            if own[i:i + size] == phrase.split(" "):
                weights[i:i + size] = [0] * size
    return math.log1p(1_000 * sum(weights) / (len(fold(text).split()) + 20))


def test_density_equals_a_plain_search():
    pick = random.Random(8)
    parts = ["snarf", "5narfelling", "net", "nets", "blorgs", "xblorg", "plain", "", "snarf net", "net,snarf"]
    for _ in range(500):
        text = " ".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert math.isclose(LEXICON.density(text), plain_density(LEXICON, text)), text
    long = "plain snarf net blorg " * 100_000
    assert math.isclose(LEXICON.density(long), plain_density(LEXICON, long))


def test_harmless_phrases_are_learned(spark):
    texts, labels = labelled(400)
    for i in (101, 102, 103):
        texts[i] += " snarfel kettle"
    rows = [*texts.items(), *list(texts.items())[:40]]                  # some documents twice
    lexicon = toxicity.learn(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert "snarfel kettle" in lexicon.exceptions
    clean = " ".join(words(50, 4))
    assert lexicon.score(f"{clean} snarfel kettle") < toxicity.THRESHOLD <= lexicon.score(f"{clean} snarfel")
