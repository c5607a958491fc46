"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

A document's digest is a leaf. Every source has a tree over its documents in the order of
their ids, up to ``FAN_OUT`` nodes under each parent; a tree of the same kind over the sources
ends in the root. Built nodes are stored as rows that name their parent, and a recursive query
climbs from every document to the root: at each step it notes the sibling digests and folds
them with the document's own, so a changed document gives another root.

Places in the order come from a range sort over all tasks, so one source may hold most rows.
Every climber of a big tree passes the same few nodes near the root: those, fewer than
``FAN_OUT ** NEAR_ROOT`` in number, are broadcast.

Null fields count as ``-``. Repeated ids are leaves of their own, ordered by digest. An empty
table gives no rows; columns that are not named as fields do not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.session import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
NEAR_ROOT = 9
LEVELS_PER_TABLE = 4
# A node's number: its distance from the root, then its place among the nodes there.
_PLACES = 48

_CLIMB = """
WITH RECURSIVE climb MAX RECURSION LEVEL 200 AS (
  SELECT place, up, slot, folded, CAST(NULL AS BINARY) AS siblings FROM {start}
  UNION ALL
  SELECT /*+ <hint>(n) */ c.place, n.up, n.slot,
    unhex(sha2(array_join(transform(n.children, (d, i) -> IF(i = c.slot, lower(hex(c.folded)), d)), ''), 256)),
    <siblings>
  FROM climb c JOIN {nodes} n ON c.up = n.node
)
SELECT * FROM climb WHERE <kept> LIMIT ALL
"""
_SIBLINGS = "unhex(array_join(filter(n.children, (d, i) -> i != c.slot), ''))"


def digest(*fields: Column | str) -> Column:
    """SHA-256 of fields, each written as its length in bytes, a colon and its value."""

    def written(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows``, written, with ``place``: 0 for the first in ``order``, and so on.

    Each task numbers its range; what it has to add follows from the number of rows per task.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = cut_lineage(ranges.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    counts = sorted(tuple(r) for r in numbered.groupBy(task.alias("task")).count().collect())
    before, total = [], 0
    for number, count in counts:
        before.append((number, total))
        total += count
    starts = rows.sparkSession.createDataFrame(before, "_task long, _before long")
    within = F.col("_at") - F.shiftleft(task, 33)
    placed = numbered.withColumn("_task", task).join(F.broadcast(starts), "_task")
    return placed.withColumn("place", F.col("_before") + within).drop("_task", "_before", "_at")


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree with so many of them."""
    powers = F.array(*(F.lit(FAN_OUT**i).cast("long") for i in range(39)))
    return F.size(F.filter(powers, lambda p: p < leaves))


def _linked(members: DataFrame) -> DataFrame:
    """``members`` with ``up``, the number of their parent, and ``slot``, their place under it.

    A member knows its ``index`` in its level, the ``height`` left above it, the ``depth`` of
    its tree's root, the place ``first`` its tree starts from, and what its root hangs on.
    """
    at_root = F.col("height") == 0
    parent = F.shiftleft((F.col("top") + F.col("height") - 1).cast("long"), _PLACES) + F.col("first") + F.floor(F.col("index") / FAN_OUT)
    return members.withColumns(
        {
            "up": F.when(at_root, F.col("outer")).otherwise(parent),
            "slot": F.when(at_root, F.col("outer_slot")).otherwise((F.col("index") % FAN_OUT).cast("int")),
        }
    )


_TREE = ("first", "top", "outer", "outer_slot")


def _parents(level: DataFrame) -> DataFrame:
    """The nodes right above the members of ``level``."""
    children = F.transform(F.array_sort(F.collect_list(F.struct("slot", "digest"))), lambda c: F.lower(F.hex(c["digest"])))
    parents = level.groupBy(F.col("up").alias("node")).agg(
        children.alias("children"),
        F.floor(F.min("index") / FAN_OUT).alias("index"),
        (F.min("height") - 1).alias("height"),
        *(F.min(c).alias(c) for c in _TREE),
    )
    return _linked(parents.withColumn("digest", F.unhex(F.sha2(F.array_join("children", ""), 256))))


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All nodes above ``leaves``, written a few levels at a time, and the roots of the trees."""
    tables, roots, level = [], leaves.where("height = 0"), leaves.where("height > 0")
    left = leaves.agg(F.max("height")).first()[0] or 0
    while left > 0:
        levels = []
        for step in range(min(left, LEVELS_PER_TABLE)):
            parents = _parents(level)
            levels.append(parents.withColumn("step", F.lit(step)))
            level = parents.where("height > 0")
        built = cut_lineage(reduce(DataFrame.unionByName, levels))
        tables.append(built.select("node", "up", "slot", "children"))
        roots = roots.unionByName(built.where("height = 0").select(roots.columns))
        level = built.where((F.col("step") == len(levels) - 1) & (F.col("height") > 0))
        left -= len(levels)
    return tables, roots


def _climb(start: DataFrame, nodes: DataFrame, hint: str, siblings: str = _SIBLINGS, kept: str = "true") -> DataFrame:
    """One row per climber (a place) and step: its next parent, folded digest, the siblings met."""
    query = _CLIMB.replace("<hint>", hint).replace("<siblings>", siblings).replace("<kept>", kept)
    return cut_lineage(start.sparkSession.sql(query, start=start, nodes=nodes))


def _met(steps: DataFrame) -> DataFrame:
    """All siblings of each climber in one text, from the deepest step up; ``steps`` may hold
    other columns of which each climber has one value."""
    others = [c for c in steps.columns if c not in ("place", "up", "slot", "folded", "siblings")]
    # Deeper nodes have greater numbers; nothing is above the root.
    met = F.when(F.col("siblings").isNotNull(), F.struct((-F.coalesce("up", F.lit(-1))).alias("step"), "siblings"))
    return steps.groupBy("place").agg(F.array_sort(F.collect_list(met)).alias("met"), *(F.max(c).alias(c) for c in others)).select(
        "place", F.array_join(F.transform("met", lambda m: F.lower(F.hex(m["siblings"]))), "").alias("proof"), *others
    )


def _ways(start: DataFrame, nodes: DataFrame) -> DataFrame:
    """``proof`` and ``folded_root`` (binary) of every place in ``start``.

    Near the root all climbers of a branch meet the same siblings, so those are noted once per
    branch, of which there are fewer than ``FAN_OUT ** (NEAR_ROOT + 1)``.
    """
    near = NEAR_ROOT << _PLACES
    below = _climb(start, nodes.where(F.col("node") >= near), "MERGE")
    upper = nodes.where(F.col("node") < near)
    ends = below.where(F.col("up").isNull() | (F.col("up") < near))
    tops = _climb(ends, upper, "BROADCAST", "CAST(NULL AS BINARY)", "up IS NULL")
    branch = F.col("up") * FAN_OUT + F.col("slot")
    branches = ends.select(branch.alias("place"), "up", "slot", F.lit(None).cast("binary").alias("folded")).where("up IS NOT NULL").distinct()
    tails = _met(_climb(branches, upper, "BROADCAST")).select(F.col("place").alias("branch"), F.col("proof").alias("tail"))
    none = F.lit(None)
    notes = below.select("place", "up", "siblings", F.when(F.col("up") < near, branch).alias("branch"), none.cast("binary").alias("root")).unionByName(
        tops.select("place", "up", none.cast("binary").alias("siblings"), none.cast("long").alias("branch"), F.col("folded").alias("root"))
    )
    return _met(notes).join(F.broadcast(tails), "branch", "left").select(
        "place", F.concat("proof", F.coalesce("tail", F.lit(""))).alias("proof"), F.lower(F.hex("root")).alias("folded_root")
    )


def verify_documents(
    documents: DataFrame, received: dict[str, str] | None = None, fields: tuple[str, ...] = FIELDS, id_column: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Build the manifest of ``documents`` and check what was received against it.

    ``received`` names, for fields that may have changed on the way, the column that holds what
    arrived. One row per document: its id, ``leaf``, ``subroot`` of its source, ``root``,
    ``proof`` (all sibling digests on its way up, left to right), ``folded_root``, the root that
    the received fields lead to, and ``verified``, whether that is the root.
    """
    arrived = received or {}
    leaves = _placed(
        documents.select(
            F.col(source).alias("source"),
            F.col(id_column).alias("id"),
            F.unhex(digest(*fields)).alias("digest"),
            F.unhex(digest(*(arrived.get(f, f) for f in fields))).alias("got"),
        ),
        "source", "id", "digest",
    )
    sources = _placed(leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("leaves")), "first")
    sources = sources.withColumnRenamed("place", "rank")
    n_sources = sources.count()
    height = leaves.sparkSession.range(1).select(_height(F.lit(n_sources))).first()[0]
    none = lambda kind: F.lit(None).cast(kind)
    # The tree over the sources starts at the root; a source's own tree hangs on its leaf there.
    over = _linked(
        sources.select(
            F.col("first").alias("tree"), "source", "leaves", F.col("rank").alias("index"), F.lit(height).alias("height"),
            F.lit(0).cast("long").alias("first"), F.lit(0).alias("top"), none("long").alias("outer"), none("int").alias("outer_slot"),
        )
    )
    trees = over.select(
        F.col("source").alias("_source"), F.col("tree").alias("first"), F.lit(height).alias("top"),
        _height(F.col("leaves")).alias("height"), F.col("up").alias("outer"), F.col("slot").alias("outer_slot"),
    )
    members = leaves.join(trees, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    members = cut_lineage(_linked(members.withColumn("index", F.col("place") - F.col("first"))))
    levels, subroots = _grown(members.select("digest", "index", "height", *_TREE, "up", "slot"))
    subroots = cut_lineage(subroots.select(F.col("first").alias("tree"), F.col("digest").alias("subroot")))
    upper, roots = _grown(over.join(subroots, "tree").withColumnRenamed("subroot", "digest").select("digest", "index", "height", *_TREE, "up", "slot"))
    root = roots.select("digest").first()
    start = members.select("place", "up", "slot", F.col("got").alias("folded"))
    nodes = levels + upper or [members.limit(0).select("up", "slot", F.col("up").alias("node"), F.array(F.lit("")).alias("children"))]
    ways = _ways(start, reduce(DataFrame.unionByName, nodes))
    root_digest = F.lit(root[0].hex() if root else None).cast("string")
    return (
        members.select("place", "id", "digest", "first")
        .join(subroots, F.col("first") == F.col("tree"))
        .join(ways, "place")
        .select(
            F.col("id").alias(id_column),
            F.lower(F.hex("digest")).alias("leaf"),
            F.lower(F.hex("subroot")).alias("subroot"),
            root_digest.alias("root"),
            "proof",
            "folded_root",
            (F.col("folded_root") == root_digest).alias("verified"),
        )
    )
