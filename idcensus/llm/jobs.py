"""Ready-made corpus jobs over a folder of input tables.

Each function takes a ``SparkSession`` and a folder with the Parquet tables
``documents``, ``labels``, ``benchmark`` and ``embeddings`` and returns a ``DataFrame``. Jobs
that write put their outputs in a fresh folder under the session's shared
checkpoint folder. Tokenizer files are taken from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idcensus.llm import (
    decontaminate,
    fill_in_middle,
    hard_negatives,
    language,
    lm_scoring,
    pieces,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    source_mixing,
    token_counts,
    token_store,
)
from idcensus.llm.corpus import read_table
from idcensus.session import work_path


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    text = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and read back each document's place and checksum."""
    target = work_path(spark, "tokens")
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    token_store.write_tokens(read_table(spark, data_dir, "documents"), target, definition)
    rows = token_store.read_tokens(spark, target)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def random_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 16 random shards and read back each document's place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = sharding.write_shards(docs, work_path(spark, "shards"))
    text = F.col("record.text")
    return rows.select(
        F.col("record.doc_id").alias("doc_id"), sharding.record_bytes("record.text").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document and whether it exceeds 4096 tokens."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and the checksum of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    rows = pieces.decode(pieces.encode(read_table(spark, data_dir, "documents"), model), model)
    return rows.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.crc32("text").alias("text_crc32"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return language.identify(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also paraphrased."""
    return decontaminate.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a bigram model of the corpus."""
    return lm_scoring.score(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals of each document and whether the rules keep it."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; 0.3 and more counts as good."""
    scored = quality_classifier.score(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every 50th vector; every 7th vector carries the next label as noise."""
    rows = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document with its middle moved to the end, and of the text restored from it."""
    rows = fill_in_middle.transform(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore(), 256).alias("restored_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1 and 2 in turn, takes from each document."""
    rows = source_mixing.mix(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
