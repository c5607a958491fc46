"""Near-duplicates by 64-bit fingerprints, found by hashing the ball around each fingerprint.

Two fingerprints that differ in at most k bits meet half way: each lists the values within
k/2 bits of itself, and both list a common one. Grouping by listed value therefore finds
every pair without comparing all of them. For odd k only one of the two has to go the extra
bit; their numbers of set bits differ in parity, so fingerprints with an odd number do.

A whole ball is large, so a coarse pass first keeps the fingerprints that have any
neighbour: one third of the bits is left out in turn, and balls are hashed on the rest,
where the two differ less.

Texts without words (null included) have fingerprint zero and link like any other.
Repeated rows and equal texts share a fingerprint. Empty tables give empty results.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.graph import connected_components
from panelcraft.session import cut_lineage

BITS = 64
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a whole text as a signed 64-bit number."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[len(words) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], HASH_SEED) for i, j in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 65536):
        bits = np.unpackbits(hashes[i : i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column of whole texts: A-Z lower-cased, shingles of words, XXH64, majority of bits."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(positions: range | list[int], weight: int) -> list[int]:
    return [_signed(sum(1 << i for i in chosen)) for chosen in combinations(positions, weight)]


def _with_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints that may have another one within ``max_bits``; none that has is lost."""
    if max_bits < 1:
        return prints.limit(0)
    blocks = [list(range(i * BITS // 3, (i + 1) * BITS // 3)) for i in range(3)]
    radius = -(-(max_bits - -(-max_bits // 3)) // 2)
    looks = []
    for i, left_out in enumerate(blocks):
        rest = [b for b in range(BITS) if b not in left_out]
        keep = _signed(sum(1 << b for b in rest))
        looks += [(i, keep, flip) for weight in range(radius + 1) for flip in _flips(rest, weight)]
    listed = F.explode(
        F.transform(
            F.array(*(F.struct(F.lit(i).alias("block"), F.lit(k).alias("keep"), F.lit(f).alias("flip")) for i, k, f in looks)),
            lambda x: x,
        )
    )
    same = Window.partitionBy("block", "value").orderBy("print")
    return (
        prints.select("print", listed.alias("x"))
        .select("print", "x.block", F.col("print").bitwiseAND(F.col("x.keep")).bitwiseXOR(F.col("x.flip")).alias("value"))
        .select("print", (F.lag("print").over(same).isNotNull() | F.lead("print").over(same).isNotNull()).alias("met"))
        .where("met")
        .select("print")
        .distinct()
    )


def similar_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct values of column ``print``, at most ``max_bits`` apart.

    Fingerprints within ``max_bits`` of each other end up connected; not every such pair is
    listed. All that list a value are linked to one member near it, so a crowded value
    gives a row per member and no pairs among them.
    """
    near = max_bits // 2
    masks = [(flip, w) for w in range(near + 1) for flip in _flips(range(BITS), w)]
    outer = []
    if max_bits % 2:
        # Of an odd number of differing bits, more than half lie in one half of the word.
        outer = [(f, near + 1) for half in (range(32), range(32, 64)) for f in _flips(half, near + 1)]
    table = lambda rows: F.array(*(F.struct(F.lit(f).alias("flip"), F.lit(w).alias("weight")) for f, w in rows))
    ball = table(masks)
    if outer:
        ball = F.when(F.bit_count("print") % 2 == 1, table(masks + outer)).otherwise(ball)
    value = Window.partitionBy("value")
    return (
        cut_lineage(_with_neighbours(prints, max_bits))
        .select("print", F.explode(ball).alias("x"))
        .select("print", F.col("print").bitwiseXOR(F.col("x.flip")).alias("value"), "x.weight")
        .withColumn("centre", F.min(F.when(F.col("weight") <= near, F.col("print"))).over(value))
        .where("centre != print")
        .where(F.bit_count(F.col("centre").bitwiseXOR(F.col("print"))) <= max_bits)
        .select(F.col("centre").alias("a"), F.col("print").alias("b"))
        .distinct()
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Fingerprint of each document and the smallest id that links lead to: one row per document.

    Columns: the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    prints = cut_lineage(documents.select(F.col(id_column), fingerprint(F.col(text), shingle_words).alias("print")))
    first = cut_lineage(prints.groupBy("print").agg(F.min(id_column).alias("first")))
    links = cut_lineage(similar_fingerprints(first.select("print"), max_bits))
    named = (
        links.join(first.withColumnRenamed("print", "a").withColumnRenamed("first", "one"), "a")
        .join(first.withColumnRenamed("print", "b").withColumnRenamed("first", "two"), "b")
        .select("one", "two")
    )
    components = connected_components(named, "one", "two")
    member_of = first.join(components, F.col("first") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(member_of, "print").select(
        id_column, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One document of each group, the one with the smallest id, all columns as they are.

    Rows that repeat an id count as one document. Rows without an id all stay.
    """
    groups = near_duplicates(documents.where(F.col(id_column).isNotNull()), id_column, text, shingle_words, max_bits)
    first = groups.where(F.col(id_column) == F.col("component_id")).select(id_column)
    kept = documents.join(first, id_column, "left_semi").dropDuplicates([id_column])
    return kept.unionByName(documents.where(F.col(id_column).isNull()))
