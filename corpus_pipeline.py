"""Prepares the documents of a folder for training: quality, near copies, benchmark leaks,
secrets, packing. Every stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm import contamination, near_duplicates, packing, quality, secrets
from tamiz.session import run_dir
from tamiz.sources.tables import load


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    cleaned = quality.clean_documents(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of rows that share 80% of their five-word shingles.

    Rows are told apart by id and text, so rows without an id and rows that share one are judged
    each; of fully repeated ones the first stays. Texts without words are no copies of each other."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("row_key", key)
    kept = near_duplicates.near_duplicates(keyed, id_col="row_key").where("kept").select(F.col("id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return contamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with owner-specific credentials masked."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer)).withColumnRenamed("id", "doc_id")


STAGES = [("quality rules", clean_lines), ("near duplicates", drop_near_copies),
          ("benchmark decontamination", drop_benchmark_leaks), ("secrets", mask_live_secrets),
          ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each is stored before the next reads it."""
    docs, folder = load(spark, sf_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
