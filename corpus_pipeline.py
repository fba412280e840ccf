"""From raw documents to token ids, in stages that each write a table.

Poor texts go first, then near-duplicates and documents that hold benchmark
text; personal data is replaced by its kind, and what is left is encoded. Every
stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, encode, near_duplicates, pii, quality
from tidemark.session import scratch_path


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the latest quality policy."""
    return quality.apply_policy(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, "doc_id")


def remove_test_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of whose words less than a twentieth repeats benchmark items."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with mail and IP addresses, cards and phone numbers replaced."""
    return pii.redact(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, in place of its text."""
    return encode.encode_texts(docs, encode.public_tokenizer(), keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_test_text),
    ("personal data", redact_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's table is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
