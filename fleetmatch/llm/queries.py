"""Jobs over a folder of training-data tables, one for each operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmatch.llm import bpe, secrets, warc
from fleetmatch.llm.decontamination import find_leaks
from fleetmatch.llm.markov import score_texts
from fleetmatch.llm.mixing import cyclic_weights, mix_sources
from fleetmatch.llm.near_duplicates import near_duplicates
from fleetmatch.llm.neighbours import nearest
from fleetmatch.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity
from fleetmatch.session import scratch_dir


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector by id, each searched among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to compressed web archives and lists the records found in them."""
    files = warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_dir(spark, "web-archive"))
    return warc.read_archives(files, payloads=False).drop("payload", "url")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, and the text they decode to, as digests.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    ids = bpe.encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), tokenizer)
    ids = ids.select("doc_id", bpe.n_tokens().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    texts = bpe.decode_ids(ids, tokenizer)
    return texts.withColumn("decoded_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of those that stand there plainly, and a list of all."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = secrets.find_secrets(docs)
    count = lambda kind: F.size(F.filter("plain_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(secrets.listed("plain_secrets").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, secrets.KINDS), digest, secrets.listed("secrets").alias("spans"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents by a hidden Markov model that learns from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names and units."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of all documents in a mix of their own size, with sources weighted 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, cyclic_weights(docs, [5.0, 2.0, 1.0]))
