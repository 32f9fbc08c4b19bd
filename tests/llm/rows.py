"""Small documents for the tests.  All texts are made up here."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(count: int, seed: int, letters: str = "abcdefghij") -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(count)]


def documents(spark, texts: dict | list, **columns):
    """Rows of the documents table; ``texts`` maps ids to texts, or is a list
    of pairs when ids repeat."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(i, t, columns.get("lang", "en"), columns.get("source", "s"), len(t or ""))
            for i, t in pairs]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def stored(spark, df, scratch_dir: str, name: str):
    """``df`` as a stored table, which reads the same way each time."""
    import uuid
    path = f"{scratch_dir}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
