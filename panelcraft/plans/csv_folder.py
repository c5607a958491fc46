"""Ingest of a folder of raw CSV files, ``<dataset>/<file id>.csv``, of any size.

Files are read by line, so a large one is shared among tasks. What holds for a whole file (its
encoding, line numbers and columns) is found by sums over its blocks and brought back to the
lines by block, so no task takes a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions import is_decimal_number
from panelcraft.functions.numbers import FOUR_DIGITS
from panelcraft.operators.schema import PER_FILE, NamedColumns, canonical_lines, choose_columns, rejection_reason
from panelcraft.session import cut_lineage
from panelcraft.sources.landing import LATIN1, UTF8, first_column, null_tokens, split_fields

BLOCK = ["path", "block"]
_NAME = r"([^/]+)/([^/]+)\.csv$"


def _named(path: str) -> tuple[Column, Column]:
    """Dataset and file id, as the path gives them."""
    return F.regexp_extract(path, _NAME, 1).alias("dataset"), F.regexp_extract(path, _NAME, 2).try_cast("long").alias("file_id")


def read_fields(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(fields of every line with its ``number`` in the file, from 0 for the header; blocks of the files).

    A file is UTF-8 if all its lines are, else Latin-1. The reader drops a byte-order mark.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n")
    lines = cut_lineage(
        reader.text(folder).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").cast("binary").alias("line"),
        )
    )
    valid = F.call_function("is_valid_utf8", F.col("line").cast("string"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut_lineage(
        lines.groupBy(*BLOCK)
        .agg(F.min("id").alias("first"), F.count("*").alias("lines"), F.bool_and(valid).alias("valid"))
        .select(
            *BLOCK,
            (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.bool_and("valid").over(Window.partitionBy("path")).alias("utf8"),
        )
    )
    text = F.when(F.col("utf8"), F.decode("line", UTF8)).otherwise(F.decode("line", LATIN1))
    decoded = lines.join(blocks, BLOCK).select(*BLOCK, (F.col("id") + F.col("shift")).alias("number"), text.alias("text"))
    ended = F.when(F.endswith("text", F.lit("\r")), F.substring("text", F.lit(1), F.length("text") - 1)).otherwise(F.col("text"))
    return cut_lineage(decoded.select(*BLOCK, "number", split_fields(ended).alias("fields"))), blocks.select(*BLOCK)


def describe_folder(fields: DataFrame, named: tuple[NamedColumns, ...]) -> DataFrame:
    """Each file's chosen columns, from its header and what all fields of each column look like."""
    values = fields.where("number > 0").select("path", F.posexplode(null_tokens(F.col("fields"))).alias("at", "field"))
    looks = (
        values.where("field IS NOT NULL")
        .groupBy("path", "at")
        .agg(F.bool_and(is_decimal_number("field")).alias("numeric"), F.bool_or(F.col("field").rlike(FOUR_DIGITS)).alias("digits"))
        .groupBy("path")
        .agg(F.collect_set(F.when(~F.col("numeric"), F.col("at"))).alias("texts"), F.collect_set(F.when(F.col("digits"), F.col("at"))).alias("digits"))
    )
    files = fields.where("number = 0").select("path", *_named("path"), F.col("fields").alias("header")).join(looks, "path", "left")
    among = lambda name, i: F.coalesce(F.array_contains(F.col(name), i), F.lit(False))
    year_named = lambda i: F.lower(F.get("header", i)).contains("year")
    digits_at = first_column(F.col("header"), lambda i: among("digits", i))
    numeric_at = first_column(F.col("header"), lambda i: ~among("texts", i) & ~year_named(i))
    return choose_columns(files, digits_at, numeric_at, named)


def ingest(spark: SparkSession, folder: str, named: tuple[NamedColumns, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(canonical rows, rejected files) of all CSV files under ``folder``; ``named`` columns are
    taken as told, others are found. Files without a single byte appear in neither."""
    fields, blocks = read_fields(spark, folder)
    described = cut_lineage(describe_folder(fields, named).select("path", *PER_FILE))
    readable = blocks.join(described.where(rejection_reason().isNull()), "path")
    lines = fields.where("number > 0").join(readable, BLOCK)
    rows = canonical_lines(lines.withColumns({"pos": F.col("number") - 1, "fields": null_tokens(F.col("fields"))}))
    return rows, described.select("file_id", "path", "dataset", rejection_reason().alias("reason")).where("reason IS NOT NULL")
