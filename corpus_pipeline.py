"""Cleans a document corpus and writes it as token ids, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the source tables.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm import decontaminate, mixture, queries, simhash, token_files, toxicity
from tierhouse.llm.texts import read_table, scratch_path, stored

MIXED_SHARE = 0.9


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that the learned lexicon calls toxic."""
    score = queries.learned_lexicon(spark, source_dir).scores(docs["text"])
    return docs.filter(score < toxicity.THRESHOLD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of a benchmark item."""
    return decontaminate.without_overlaps(docs, read_table(spark, source_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Thins out sources above their weight; no document is taken twice."""
    return mixture.mixed_documents(docs, budget_share=MIXED_SHARE, max_epochs=1)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Writes the token files and returns them as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, path, token_files.vocabulary())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixture", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
