"""Near-duplicates by the similarity of whole texts' word shingles, found through bottom-k sketches.

One hash function gives every shingle a number; a document's sketch keeps its k smallest.
Similar documents keep mostly the same numbers, so lists of the documents that keep the same
two neighbouring numbers bring them together. Unrelated documents often have a common number
but seldom two in a row, so large corpora do not run together. Only a document's rarest
neighbours need a list: two documents that share enough of their sketches also share one of
those. All documents that lists connect form a
cluster, and links are looked for inside clusters only, block by block: the overlap of two
sketches bounds what the sketch of their union would estimate and rules most pairs out, the
others are compared by their full sets.

Equal sets are one node from the start, so copies cost nothing. A cluster's comparisons grow
with the square of its different sets; they run as matrix products, each block pair a task.

Texts without words (null included) have an empty set and stay alone. Repeated rows and ids
group like any other. Rows without an id get the group of their text and are all kept. Empty
tables give empty results.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.graph import connected_components
from panelcraft.session import cut_lineage

SKETCH_SIZE = 128
# Documents with 80 % similarity share 102 of 128 numbers on average, and fewer than 57 %
# of them once in ten billion pairs.
SHARED_PART = 0.57
# They share 81 of the 127 neighbours on average, and fewer than a quarter as rarely. Sets that
# are kept whole share more than half of theirs at least, as every difference parts two at most.
SHARED_NEIGHBOURS = 0.25
BLOCK_DOCUMENTS = 512
BROADCAST_ROWS = 1_000_000
HASH_SEED = 42
# Lists are kept by this part of a hash; sets that meet by chance are told apart when compared.
LIST_BITS = (1 << 48) - 1


class _WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        self[word] = value = xxhash.xxh64_intdigest(word, HASH_SEED)
        return value


def _scatter(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, shingle_words: int, hashes: dict) -> np.ndarray:
    """Sorted numbers of a text's distinct shingles; of the whole text if it has fewer words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - shingle_words + 1)
    total = np.full(n, len(words) - n, np.uint64)
    for k in range(min(shingle_words, len(words))):
        total = _scatter(total + np.uint64(0x9E3779B97F4A7C15)) ^ each[k : k + n]
    return np.unique(_scatter(total))


def sketches(documents: DataFrame, id_column: str, text: str, shingle_words: int, k: int) -> DataFrame:
    """Per document: its id, ``size`` and ``digest`` of its set, and ``sketch``, the k smallest numbers."""

    @F.pandas_udf("size long, digest binary, sketch array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        hashes = _WordHashes()
        rows = []
        for each in texts:
            found = shingle_set(each, shingle_words, hashes)
            rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), found[:k].view(np.int64)))
        return pd.DataFrame(rows, columns=["size", "digest", "sketch"])

    return documents.select(F.col(id_column).alias("id"), sketched(F.col(text)).alias("s")).select("id", "s.*")


def _scale() -> Column:
    """A set's size on a scale where similar sets are at most ``_reach`` apart."""
    return F.ceil(1000 * F.log("size"))


def _reach(percent: int) -> int:
    return math.ceil(1000 * math.log(100 / percent)) + 1


def _clusters(nodes: DataFrame, percent: int, k: int) -> DataFrame:
    """Groups of nodes that lists of retained numbers connect: columns node, cluster.

    ``nodes`` has node, size, sketch. Each two neighbours of a sketch count as one number here.
    Similar sets have similar sizes, so a number counts for a node only if another one of about
    its size keeps it. That leaves of each node its shared numbers, fewer than k, the rarest of
    which make the lists; neighbours by size are linked there. A node holds a number once, so
    even one that all nodes hold brings a task little more than 1/k of the rows. Sets of one
    shingle are similar to equal ones only and need no list.
    """
    reach, scale = _reach(percent), _scale()
    same = Window.partitionBy("number")
    up_to = lambda end: F.count("*").over(same.orderBy(scale).rangeBetween(Window.unboundedPreceding, end))
    pairs = F.zip_with(F.slice("sketch", 1, F.size("sketch") - 1), F.slice("sketch", 2, F.size("sketch") - 1), lambda a, b: F.xxhash64(a, b).bitwiseAND(LIST_BITS))
    kept = nodes.where("size > 1").select("node", "size", F.explode(pairs).alias("number"))
    shared = kept.withColumns({"holders": F.count("*").over(same), "alike": up_to(reach) - up_to(-reach - 1)}).where("alike > 1")
    needed = F.greatest(F.lit(1), F.floor(F.least("size", F.lit(k)) * SHARED_NEIGHBOURS)).cast("int")
    # Dealt out as plain rows, which take half the room of partly collected lists.
    rarest = (
        shared.select("node", "size", "holders", "number")
        .repartition("node")
        .groupBy("node", "size")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "number"))).alias("shared"))
        .where(F.size("shared") >= needed)
        .select("node", "size", F.explode(F.slice("shared", 1, F.size("shared") - needed + 1)).alias("s"))
        .select("node", scale.alias("scale"), "s.number")
    )
    before = F.lag(F.struct("node", "scale")).over(same.orderBy("scale", "node"))
    edges = rarest.withColumn("before", before).where(F.col("scale") - F.col("before.scale") <= reach)
    edges = edges.select("node", F.col("before.node").alias("other")).where("node != other").distinct()
    return connected_components(edges, "node", "other").withColumnRenamed("component", "cluster")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many numbers each two sets share."""
    values, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = holders[column] > 1
    row, column = row[common], (np.cumsum(holders > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def similar_sets(sets: list[np.ndarray], percent: int, k: int) -> list[tuple[int, int]]:
    """Pairs of sets whose intersection is at least ``percent`` % of their union, as many as
    connect all that such pairs connect."""
    kept = np.array([min(k, len(s)) for s in sets])
    least = np.maximum(1, np.floor(kept * SHARED_PART))
    likely = _overlaps([s[:k] for s in sets]) >= np.maximum(least[:, None], least[None, :])
    np.fill_diagonal(likely, False)
    left = np.flatnonzero(likely.any(axis=1))
    if not len(left):
        return []
    size = np.array([len(sets[i]) for i in left], np.int64)
    both = _overlaps([sets[i] for i in left]).astype(np.int64)
    linked = likely[np.ix_(left, left)] & (100 * both >= percent * (size[:, None] + size[None, :] - both))
    links, seen = [], np.zeros(len(left), bool)
    for start in range(len(left)):
        reached = [] if seen[start] else [start]
        seen[start] = True
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & ~seen)
            seen[new] = True
            reached += new.tolist()
            links += [(int(left[at]), int(left[other])) for other in new]
    return links


def _banded(nodes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """``clusters`` with each node's band of sizes and, in large clusters, the blocks of every band.

    Similar sets lie in the same or neighbouring bands. A cluster has some 200 bands at most.
    """
    band = F.floor(_scale() / _reach(percent)).alias("band")
    sized = cut_lineage(nodes.select("node", band).join(_listed(clusters), "node"))
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks")
    large = (
        sized.groupBy("cluster", "band")
        .agg(F.count("*").alias("n"))
        .groupBy("cluster")
        .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("band", blocks))).alias("blocks"))
        .where(F.col("total") > BLOCK_DOCUMENTS)
        .select("cluster", "blocks")
    )
    return sized.join(_listed(cut_lineage(large)), "cluster", "left")


def _links(members: DataFrame, shingle_words: int, percent: int, k: int) -> DataFrame:
    """Links (a, b) inside clusters; ``members`` has node, cluster, band, blocks, text.

    A small cluster is one task's work, and so are each two blocks of a large one whose sizes are near.
    """
    band, blocks = F.col("band"), F.col("blocks")
    place = lambda of_band, number: of_band * (1 << 32) + number
    near = F.filter(F.array(band - 1, band, band + 1), lambda b: F.map_contains_key(blocks, b))
    there = F.flatten(F.transform(near, lambda b: F.transform(F.sequence(F.lit(0).cast("long"), blocks[b] - 1), lambda n: place(b, n))))
    own = F.when(blocks.isNull(), F.lit(0).cast("long")).otherwise(place(band, F.pmod(F.xxhash64("node"), blocks[band])))
    others = F.when(blocks.isNull(), F.array(F.lit(0).cast("long"))).otherwise(there)
    met = members.select("node", "cluster", "text", own.alias("own"), F.explode(others).alias("other")).select(
        "node", "cluster", "text", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = _WordHashes()
        sets = [shingle_set(text, shingle_words, hashes) for text in rows["text"]]
        nodes = rows["node"].tolist()
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in similar_sets(sets, percent, k)], columns=["a", "b"])

    kind = members.schema["node"].dataType.simpleString()
    return met.groupBy("cluster", "one", "two").applyInPandas(compare, f"a {kind}, b {kind}")


def _listed(rows: DataFrame) -> DataFrame:
    """``rows``, broadcast if they are few: sketches and texts then stay where they are."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80, k: int = SKETCH_SIZE
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, the smallest id that
    links lead to, and ``kept``, whether that is the document itself."""
    found = sketches(documents, id_column, text, shingle_words, k)
    sets = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
    filled = sets.where("size > 0 AND id IS NOT NULL")
    # Of equal sets one row stands for all; only sets that occur again have to be looked up.
    again = filled.groupBy("digest").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = _listed(cut_lineage(again.select("digest", F.col("first.row").alias("first"))))
    nodes = filled.join(again, "digest", "left").where("first IS NULL OR first = row")
    nodes = nodes.select(F.col("id").alias("node"), "size", "sketch")
    clusters = cut_lineage(_banded(nodes, cut_lineage(_clusters(nodes, percent, k)), percent))
    texts = documents.select(F.col(id_column).alias("node"), F.col(text).alias("text"))
    members = texts.join(_listed(clusters), "node").dropDuplicates(["node", "text"])
    links = cut_lineage(_links(members, shingle_words, percent, k))
    components = connected_components(links, "a", "b")
    of_set = filled.groupBy("digest").agg(F.min("id").alias("node")).join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return sets.join(of_set, "digest", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
