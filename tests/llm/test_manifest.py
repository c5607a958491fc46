"""The Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from panelcraft.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, up int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, i):
    out = []
    for level in levels[:-1]:
        first = i // 3 * 3
        out += [d for k, d in enumerate(level[first : first + 3], first) if k != i]
        i //= 3
    return out


def by_hand(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    levels = {s: _levels([_leaf(r) for r in trees[s]]) for s in sources}
    top = _levels([levels[s][-1][0] for s in sources])
    return {
        r[0]: (levels[s][0][i], levels[s][-1][0], top[-1][0], "".join(_siblings(levels[s], i) + _siblings(top, k)))
        for k, s in enumerate(sources)
        for i, r in enumerate(trees[s])
    }


def _rows(sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7 % 1009, source, None if n % 5 == 0 else "en", n, [None, "", "a\nb", "é😀\n", "plain"][n % 5], "clash", 1))
            n += 1
    return rows


@pytest.mark.parametrize("near_root", [9, 2])
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 28}, {None: 4, "": 1, "b": 90, "B": 3, "é": 10}])
def test_manifest_equals_trees_by_hand(spark, monkeypatch, sizes, near_root):
    monkeypatch.setattr(manifest, "NEAR_ROOT", near_root)
    rows = _rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("got", F.replace("text", F.lit("\n"), F.lit("")))
    expected = by_hand(rows)
    changed = {r[0] for r in rows if r[4] and "\n" in r[4]}
    found = manifest.verify_documents(docs, received={"text": "got"}).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found} == expected
    assert {r["doc_id"] for r in found if not r["verified"]} == changed
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found) and len(found) == len(rows)


def test_untouched_repeated_and_missing_rows(spark):
    row = (1, "a", None, None, "x", "", 0)
    docs = spark.createDataFrame([row, row, (None, "a", None, None, None, "", 0)], SCHEMA)
    found = manifest.verify_documents(docs).collect()
    assert len(found) == 3 and all(r["verified"] for r in found)
    assert manifest.verify_documents(docs.where("false")).collect() == []
