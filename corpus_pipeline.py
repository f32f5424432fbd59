"""Cleans a corpus of documents for language-model training, stage by stage.

Each stage takes the documents that the one before kept. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmatch.llm import bpe, secrets
from fleetmatch.llm.decontamination import find_leaks
from fleetmatch.llm.near_duplicates import near_duplicates
from fleetmatch.llm.storage import small_side, stored
from fleetmatch.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a model learnt from the labels table finds toxic."""
    machine = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, machine).where(F.col("toxicity") < THRESHOLD).drop("toxicity")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates (five words, similarity 0.8)."""
    groups = near_duplicates(docs, words=5, percent=80)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(small_side(leaks), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets in the texts and counts their characters anew."""
    found = secrets.find_secrets(docs).withColumn("text", secrets.masked())
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each text by its token ids, packed as little-endian 32-bit integers, and adds their number.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return bpe.encode_texts(docs, tokenizer).withColumn("n_tokens", bpe.n_tokens())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
