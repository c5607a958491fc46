"""Runnable jobs: each reads its tables under ``base_dir`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import bottom_k, bpe, decontamination, mixing, page_text, quality_model, quality_rules, secret_scan, simhash, warc
from panelcraft.sources.tables import read_table


def quality_rules_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and the verdict of the learned quality rules."""
    return quality_rules.judge_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicate_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document among those that share four fifths of their word pairs."""
    return bottom_k.near_duplicates(read_table(spark, base_dir, "documents", "doc_id", "text"), shingle_words=2)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items each document repeats word by word, and whether it is contaminated."""
    documents = read_table(spark, base_dir, "documents", "doc_id", "text")
    found = decontamination.benchmark_overlap(documents, read_table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("overlap.matches", lambda m: m["item_id"])))
    return found.select("doc_id", "overlap", items.alias("items")).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
        "overlap.matches",
    )


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    return token_digests(spark, read_table(spark, base_dir, "documents", "doc_id", "text"))


def token_digests(spark: SparkSession, documents: DataFrame, *more: str) -> DataFrame:
    """Digests of token ids and decoded texts; ``more`` may name the ids themselves, ``ids``."""
    return bpe.Codec(spark).round_trip(documents).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to a web archive and report each page's record as read back."""
    return warc.archive_round_trip(read_table(spark, base_dir, "pages"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from learning."""
    learned = quality_model.in_training("doc_id", folds=7)
    scores = mixing.score_texts(read_table(spark, base_dir, "documents"), learned)
    return scores.select("doc_id", (~learned).alias("held_out"), *scores.columns[1:])


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.extract_main_text(read_table(spark, base_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    return quality_model.score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets such as access tokens and passwords."""
    return secret_scan.find_secrets(read_table(spark, base_dir, "documents"))
