"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before kept, as a table with the columns of
``documents``; the last returns the place of every piece in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.llm.packing import pack_documents
from fleetsense.llm.passages import drop_repeated_passages
from fleetsense.llm.secret_scan import redact_secrets
from fleetsense.llm.simhash import one_of_each_group
from fleetsense.llm.text_quality import keep_good_documents
from fleetsense.session import fresh_work_dir


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labelled ones of the corpus."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return one_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return drop_repeated_passages(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with possible secrets replaced by a mark."""
    return redact_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_text),
    ("near-duplicate documents", distinct_documents),
    ("repeated passages", distinct_passages),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = fresh_work_dir(spark, f"corpus-stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
