"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from panelcraft.llm import repetition


def every_run(values, min_length):
    n, found = len(values), set()
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and values[j] == values[j + p]:
                j += 1
            length = j + p - i
            smaller = any(all(values[k] == values[k + q] for k in range(i, i + length - q)) for q in range(1, p))
            if length >= max(min_length, 2 * p) and not smaller:
                found.add((i, length, p))
            i = j + 1
    return sorted(found)


def _some_values(draw):
    kinds = draw.choice([1, 2, 3, 30])
    values = [draw.randrange(kinds) for _ in range(draw.randint(0, 50))]
    if draw.random() < 0.6 and len(values) > 4:
        k = draw.randint(1, 15)
        values = values[:5] + (values[5 : 5 + k] * 20)[: draw.randint(5, 60)] + values[:9]
    return values


def test_runs_equal_trying_every_period():
    draw = random.Random(1)
    for _ in range(400):
        values, least = _some_values(draw), draw.choice([2, 4, 12])
        if values:
            assert [tuple(r) for r in repetition.runs(np.array(values), least).tolist()] == every_run(values, least)


def test_searching_stretches_together_finds_the_same(monkeypatch):
    draw = random.Random(2)
    for words in (10, 100, 20_000):
        monkeypatch.setattr(repetition, "TREE_WORDS", words)
        texts = [_some_values(draw) for _ in range(60)]
        found = repetition.runs_of_texts([np.array(t, np.int64) for t in texts], 7)
        assert [[tuple(r) for r in each.tolist()] for each in found] == [every_run(t, 7) for t in texts]


def test_texts_collapse_to_the_first_period(spark):
    texts = {
        0: (None, [], ""),
        1: (" \n", [], ""),
        2: ("a b c  d", [], "a b c d"),
        3: ("x " + "to be or " * 5 + "y", [(1, 15, 3)], "x to be or y"),
        4: ("no " * 30_000, [(0, 30_000, 1)], "no"),
        5: ("a b " * 5, [], " ".join(["a b"] * 5)),
    }
    docs = spark.createDataFrame([(i, t[0], "clash") for i, t in texts.items()], "doc_id long, text string, runs string")
    found = docs.withColumn("r", repetition.repetitions(F.col("text")))
    for row in found.collect():
        _, runs, collapsed = texts[row["doc_id"]]
        assert ([tuple(r) for r in row["r"]["runs"]], row["r"]["collapsed"], row["runs"]) == (runs, collapsed, "clash")
    assert found.where("false").collect() == []
