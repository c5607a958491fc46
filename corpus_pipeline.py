"""Prepare a corpus for training: raw documents in, token ids out.

Each stage works on what the one before it kept. Every result is written to the shared
checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import decontamination, jobs, quality_model, secret_scan, simhash
from panelcraft.session import cut_lineage
from panelcraft.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    found = decontamination.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), result="_overlap")
    return found.where(~F.col("_overlap.contaminated")).drop("_overlap")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    model = secret_scan.SecretFilter.train(secret_scan.starter_findings())
    clean = secret_scan.redact(F.col("text"), F.col("_found"))
    redacted = F.exists("_found", lambda f: f["is_secret"])
    return (
        docs.withColumn("_found", model.scan(F.col("text")))
        .withColumn("_clean", clean)
        .withColumn("n_chars", F.when(redacted, F.length("_clean")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
        .withColumn("text", F.col("_clean"))
        .drop("_found", "_clean")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return jobs.token_digests(spark, docs, "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
