"""The text operators applied to the tables of a folder; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from akindo.llm import decontamination, fingerprints, licenses, near_duplicates, passages, secrets, shards, substrings, subword, token_counts, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document: their number, and hashes of the ids and of the text decoded from them."""
    return subword.encode_documents(spark, _table(spark, tables_dir, "documents"), piece_model()).drop("ids")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, as they are or edited, with the place and the share found."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes, equal texts together."""
    return shards.shard_by_bytes(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    return secrets.scan_documents(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return fingerprints.fingerprint_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % of their four-word sequences."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"), size=4, percent=85)


def without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand in several places."""
    return substrings.drop_repeated_substrings(_table(spark, tables_dir, "documents")).drop("kept")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    return toxicity.classify(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages that an earlier document holds."""
    return passages.drop_repeated_passages(_table(spark, tables_dir, "documents")).drop("kept")


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy word pieces of every document, counted."""
    return token_counts.count_tokens(spark, _table(spark, tables_dir, "documents"), piece_model())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names, quotes or links to."""
    return licenses.scan_documents(_table(spark, tables_dir, "documents")).drop("found")
