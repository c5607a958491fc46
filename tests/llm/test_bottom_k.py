"""Near-duplicates by shared shingles against comparing all pairs of texts."""

from __future__ import annotations

import random

from panelcraft.llm import bottom_k

SCHEMA = "doc_id long, text string, node string, size int"


def _shingles(text, n):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def all_pairs(texts, n):
    """doc_id -> (size of the set, smallest id that links lead to)."""
    sets = {i: _shingles(t, n) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, two = group[a], group[b]
                group = {k: min(one, two) if g in (one, two) else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def _edited(words, edits, draw):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def _texts():
    draw = random.Random(4)
    base = [[f"w{draw.randrange(400)}" for _ in range(n)] for n in (6, 30, 200, 900)]
    texts = [None, "", " \t", "one", "one", "one two", "two one"]
    texts += [_edited(b, draw.randrange(1 + len(b) // 12), draw) for b in base for _ in range(25)]
    # A passage that many otherwise different texts share.
    texts += [" ".join(base[1] + [f"v{draw.randrange(10**6)}" for _ in range(draw.randrange(60))]) for _ in range(30)]
    texts.append("again " * 20_000)
    return list(enumerate(texts))


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts], SCHEMA).repartition(3)
    expected = all_pairs(texts, 2)
    for block in (512, 10):
        monkeypatch.setattr(bottom_k, "BLOCK_DOCUMENTS", block)
        rows = bottom_k.near_duplicates(docs, shingle_words=2).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows) and len(rows) == len(texts)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f", "", 0), (1, "a b c d e f", "", 0), (None, "a b c d e f", "", 0), (0, None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r["doc_id"], r["component_id"], r["kept"]) for r in bottom_k.near_duplicates(docs).collect()}
    assert found == {(None, 1, True), (0, 0, True), (1, 1, True)}
    assert bottom_k.near_duplicates(docs.where("false")).collect() == []


def test_large_clusters_are_compared_block_by_block(spark, monkeypatch):
    # Made-up texts that grow by a few words each: neighbours are similar, the ends are not.
    grown = [(i, " ".join(f"w{n}" for n in range(10 + 3 * i))) for i in range(60)]
    documents = spark.createDataFrame(grown + [(100, "quite another text")], "doc_id long, text string")
    found = lambda: {r["doc_id"]: r["component_id"] for r in bottom_k.near_duplicates(documents, shingle_words=2).collect()}
    whole = found()
    monkeypatch.setattr(bottom_k, "BLOCK_DOCUMENTS", 3)
    assert found() == whole
    sizes = [9 + 3 * i for i in range(60)]
    starts = [0] + [i for i in range(1, 60) if 100 * sizes[i - 1] < 80 * sizes[i]]
    assert whole == {i: max(s for s in starts if s <= i) for i in range(60)} | {100: 100}


def test_common_numbers_alone_do_not_make_a_cluster(spark):
    # Every number is kept by several documents, two in a row by hardly any.
    draw = random.Random(7)
    rows = [(i, 500, sorted(draw.sample(range(4000), 128))) for i in range(80)]
    alike = [(100 + i, 500, [10_000 + 3 * n for n in range(128) if n % 9 != i]) for i in range(2)]
    nodes = spark.createDataFrame(rows + alike, "node long, size long, sketch array<long>")
    found = {r["node"]: r["cluster"] for r in bottom_k._clusters(nodes, 80, 128).collect()}
    assert found == {100: 100, 101: 100}
