"""The corpus operations applied to the tables of a data folder, whole and with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsense.llm.license_scan import license_summary, scan_licenses
from fleetsense.llm.merkle_manifest import folded_root, merkle_manifest, record_digest
from fleetsense.llm.packing import pack_documents
from fleetsense.llm.page_text import extract_pages
from fleetsense.llm.secret_scan import scan_secrets
from fleetsense.llm.simhash import simhash_components
from fleetsense.llm.slot_sharding import shard_documents
from fleetsense.llm.subword_dropout import encode_documents
from fleetsense.llm.text_quality import classify_quality
from fleetsense.llm.threshold_search import best_inner_products
from fleetsense.llm.token_alignment import align_documents
from fleetsense.llm.vantage_trees import nearest_by_cosine


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_components(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every crawled page."""
    return extract_pages(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest vectors by cosine for every vector whose id is divisible by 50."""
    return nearest_by_cosine(_table(spark, data_dir, "embeddings"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest integer inner products for every vector whose id is divisible by 50."""
    return best_inner_products(_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 16 shards of near equal bytes."""
    return shard_documents(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return pack_documents(_table(spark, data_dir, "documents"))


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document under merge dropout, with the checksum of what they decode to."""
    return encode_documents(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of possible secrets in every document."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is kept, by a model of trusted documents."""
    return classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, with the digest of the groups."""
    aligned = align_documents(_table(spark, data_dir, "documents"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, proof and root of every document, and whether its record as received still leads to the root.

    As a drill, the records of about half the ids are received without their line feeds: the manifest must
    tell those that had any.
    """
    documents = _table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    records = documents.select("doc_id", "source", record_digest(*fields, received).alias("received"),
                               record_digest(*fields, F.col("text")).alias("digest"))
    manifest = merkle_manifest(records, F.col("digest"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                            folded_root(F.col("received"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licence wording in every document."""
    return license_summary(scan_licenses(_table(spark, data_dir, "documents")))
