"""From raw documents to training tokens, in stages that each call one corpus operator.

A stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet and
read back as the next stage's `docs`. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_rollup.llm import bpe, exact_dedup, mixing, quality, simhash
from metric_rollup.llm.frames import documents, keep_only, numbered, small_batches, take
from metric_rollup.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    small_batches(spark)
    model = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    rows, column = numbered(docs)
    return rows.where(quality.quality_score(column["text"], model) >= quality.GOOD).toDF(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    return keep_only(docs, kept, exact_dedup.text_sha256)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    groups = simhash.near_duplicates(docs, words=4, distance=4)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "fingerprint")
    return keep_only(docs, kept, simhash.fingerprint)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources don't drown small ones."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    small_batches(spark)
    vocabulary = bpe.load_vocabulary(spark)
    texts = take(docs, "doc_id", "lang", "source", "text").fillna("", subset=["text"])
    coded = texts.withColumn("coded", bpe.encode_and_decode(F.col("text"), vocabulary))
    return coded.select(
        "doc_id", "lang", "source", F.col("coded.ids").alias("token_ids"), F.size("coded.ids").alias("n_tokens"),
        (F.col("coded.text") == F.col("text")).alias("decodes"),
    )


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("mixing", mixed_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
