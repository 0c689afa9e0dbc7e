"""Corpus jobs over a folder of tables, with the parameters used in production.

Each job applies one operator to its whole table and returns compact columns
that are easy to compare between runs: hashes and counts instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm import (
    byte_pairs, decontaminate, fill_in_middle, language_model, lexical_search, order_minhash, personal_data, quality, sentence_pieces, simhash,
    substrings, token_counts, token_files,
)
from outreach.llm.words import free_name
from outreach.session import work_dir

GOOD = 0.3  # quality score from which a document is kept


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def id_remainder(by: int) -> Column:
    """Deals documents into fixed folds by the CRC-32 of their id."""
    return F.expr(f"crc32(cast(doc_id AS string)) % {by}")


def _joined(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many emails, IP addresses, card and phone numbers it
    holds, a hash of their places, and all spans to redact."""
    found = personal_data.find(_table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, x -> x.passes AND x.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("filter(spans, x -> x.passes)"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model of the other folds."""
    return language_model.score(_table(spark, folder, "documents"), id_remainder(7) == 2)


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each
    document's place and checksum."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", F.expr("cast(octet_length(ids) div 4 AS long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """How the fingerprint of each document changes under a large edit."""
    return order_minhash.compare_edits(_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of benchmark items."""
    hits = decontaminate.benchmark_hits(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words left when repeated 20-word windows are removed."""
    kept = substrings.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _tokens(docs: DataFrame) -> DataFrame:
    ids = byte_pairs.encode(docs, byte_pairs.read_ranks(), decoded=True)
    return ids.select("doc_id", F.expr("cast(octet_length(ids) div 4 AS long)").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    return _tokens(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))"))


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its sentences."""
    return token_counts.section_tokens(_table(spark, folder, "documents"), byte_pairs.read_ranks())


def _scored(docs: DataFrame, spark: SparkSession, folder: str, name: str = "score") -> DataFrame:
    model = quality.train(_table(spark, folder, "documents"), _table(spark, folder, "labels"), id_remainder(5) == 0)
    return quality.score(docs, model, name=name)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    scored = _scored(_table(spark, folder, "documents").select("doc_id", "text"), spark, folder)
    return scored.select("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def fill_in_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training, and
    restore every text from the result."""
    made = fill_in_middle.restore(fill_in_middle.transform(_table(spark, folder, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))


def encode_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary and decode it again."""
    ids = sentence_pieces.encode(_table(spark, folder, "documents"), sentence_pieces.read_model())
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality. Null and empty texts are scored like
    any other, as texts without words."""
    name = free_name("_quality", docs.columns)
    return _scored(docs, spark, folder, name).where(F.col(name) >= GOOD).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group. All null and empty
    texts form one group."""
    return simhash.drop_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; null texts stay null."""
    prefix = "_hit_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix += "_"
    hits = decontaminate.benchmark_hits(docs, _table(spark, folder, "benchmark"), prefix=prefix)
    return hits.withColumn("text", F.col(f"{prefix}clean_text")).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; null and empty texts stay as they are."""
    return personal_data.redact(docs)


def encode_kept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that remain, checked by decoding. Null and
    empty texts have none."""
    ids = byte_pairs.encode(docs, byte_pairs.read_ranks(), decoded=True)
    return ids.select("doc_id", "ids", F.expr("cast(octet_length(ids) div 4 AS long)").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))
