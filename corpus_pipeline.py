"""From raw documents to token ids: drop toxic texts, near duplicates and leaked test items, mask secrets, encode.

Each stage takes (spark, docs, tables_dir), where docs is what the stage
before kept. Its result is written as Parquet before the next stage reads it,
so a stage is never run twice and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akindo.llm import decontamination, near_duplicates, secrets, subword, toxicity
from akindo.llm.queries import piece_model
from akindo.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of test items."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` set to the new length."""
    masked = secrets.redact(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens and the packed token ids of each document, with hashes of both forms."""
    return subword.encode_documents(spark, docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
