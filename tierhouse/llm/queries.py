"""Jobs that apply each corpus operator to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import (
    decontaminate,
    filter_audit,
    html_text,
    line_chunks,
    mixture,
    multiset_hash,
    repeated_spans,
    simhash,
    token_files,
    toxicity,
    warc,
)
from tierhouse.llm.texts import read_table, scratch_path


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-independent fingerprints of every document and of its edit."""
    return multiset_hash.compare_with_edits(read_table(spark, source_dir, "documents"))


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, source_dir, "documents"), path,
                                  token_files.vocabulary())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, source_dir, "documents")).select(
        "doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that occur again."""
    return repeated_spans.without_repeated_passages(
        read_table(spark, source_dir, "documents"), keep_text=False)


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page, as read back from web archives written for it."""
    path = scratch_path(spark, "archives")
    index = warc.write_archives(read_table(spark, source_dir, "pages"), path)
    return warc.read_records(index, path, payload=False).drop("url")


def learned_lexicon(spark: SparkSession, source_dir: str) -> toxicity.Lexicon:
    """A lexicon from the labelled documents that aren't held out."""
    labels = read_table(spark, source_dir, "labels").filter(~toxicity.held_out())
    return toxicity.learn(read_table(spark, source_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity."""
    return toxicity.score_documents(read_table(spark, source_dir, "documents"),
                                    learned_lexicon(spark, source_dir))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return decontaminate.overlaps(read_table(spark, source_dir, "documents"),
                                  read_table(spark, source_dir, "benchmark")).drop("row_key")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often every document is taken so that half of each domain's tokens
    are English, and the rest is split by the size of languages and sources."""
    mixed = mixture.mix(read_table(spark, source_dir, "documents"), targets={(mixture.ANY, "en"): 0.5})
    return mixed.select("doc_id", F.col("_domain").alias("domain"), "lang", "source",
                        F.col("_tokens").alias("n_tokens"), F.col("_epochs").alias("epochs"))


def repeated_line_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without blocks of lines that stand elsewhere before."""
    return line_chunks.without_repeated_chunks(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's main text."""
    return html_text.main_texts(read_table(spark, source_dir, "pages"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each text filter removes after every set of other filters, per
    language and order.  An order is written in letters, A to E, for: few
    words, repeated words, many capitals, odd symbols, copies."""
    found = filter_audit.audit_documents(read_table(spark, source_dir, "documents"),
                                         read_table(spark, source_dir, "labels"))
    letters = F.create_map(*[F.lit(x) for pair in zip(
        [*filter_audit.TEXT_CHECKS, filter_audit.COPIES], "ABCDE", strict=True) for x in pair])
    return found.select(
        "part", F.array_join(F.transform("order", lambda name: letters[name]), "").alias("filter_order"),
        "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.col("over_orders").alias("shapley"))
