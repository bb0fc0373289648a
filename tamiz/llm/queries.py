"""The corpus operators applied to the stored tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm import near_duplicates as near
from tamiz.llm import byte_pairs, contamination, licences, packing, phrases, quality, ranked_search
from tamiz.llm import repeated_passages, secrets, sharding, token_files, toxicity
from tamiz.session import run_dir
from tamiz.sources.tables import load


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.line_quality(load(spark, data_dir, "documents"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document, with widely copied examples told from live ones."""
    found = secrets.find_secrets(load(spark, data_dir, "documents"))
    return secrets.span_digest(found).withColumnRenamed("id", "doc_id")


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report every document as the files give it back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(load(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    stored = token_files.read_token_files(spark, path)
    return stored.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    pieces = packing.token_pieces(load(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes that keep equal texts together."""
    placed = sharding.assign_shards(load(spark, data_dir, "documents"), 8)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles."""
    found = near.near_duplicates(load(spark, data_dir, "documents"), width=3, similarity=0.85)
    return found.withColumnRenamed("id", "doc_id")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words and more that stand elsewhere, too."""
    cut = repeated_passages.remove_repeated(load(spark, data_dir, "documents"), width=35)
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families named in every document, with the place of each notice."""
    docs = load(spark, data_dir, "documents")
    found = licences.find_licences(docs, licences.train_licences(docs))
    return found.select(F.col("id").alias("doc_id"), F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that stands in it, exactly or edited."""
    found = contamination.find_benchmark(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id").withColumnRenamed("item", "item_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by checksum, never enters the training."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")

    def held_out(name: str):
        return F.crc32(F.col(name).cast("string").cast("binary")) % 5 == 0

    model = toxicity.train(*toxicity.labelled_sample(docs, labels.where(~held_out("doc_id"))))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", "predicted")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best matching documents of every benchmark item."""
    found = ranked_search.search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"item": "item_id", "id": "doc_id"})


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return phrases.mine_phrases(load(spark, data_dir, "documents"))


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-pair ids, and the bytes that these ids give back."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(load(spark, data_dir, "documents"), ranks), ranks)
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
