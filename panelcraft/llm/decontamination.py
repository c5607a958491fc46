"""Benchmark decontamination by suffix arrays over shards of the training texts.

Each batch of documents is one shard. Its word positions are sorted by the words that
follow, and every suffix of every benchmark item is looked up there by binary search. What
comes back are the longest verbatim matches and where they lie.

Null texts and texts without words match nothing. An item shorter than the window counts as
one window of its own length. Repeated documents are judged each on its own.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.session import cut_lineage

WINDOW_WORDS = 13
MATCH = "item_id string, item_word int, word int, words int"
#: ASCII apart from letters and digits separates words; A-Z are lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Suffixes:
    """The suffixes of benchmark items, ready to be looked up in a shard."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = [words_of(text) for _, text in items]
        self.ids = [item for item, _ in items]
        self.number = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws), 1)}
        self.depth = window
        rows = [
            (i, at, min(window, len(ws)), [self.number[w] for w in ws[at : at + window]])
            for i, ws in enumerate(words)
            if ws
            for at in range(max(1, len(ws) - window + 1))
        ]
        self.item, self.at, self.length = (np.array([r[k] for r in rows], np.int64) for k in range(3))
        self.least = int(self.length.min()) if rows else 0
        low, high = (np.full((len(rows), window), fill, ">u4") for fill in (0, 2**32 - 1))
        for k, r in enumerate(rows):
            low[k, : r[2]] = high[k, : r[2]] = r[3]
        self.low, self.high = self.keys(low), self.keys(high)

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings, which sort like the words."""
        return np.ascontiguousarray(rows).view(f"S{4 * self.depth}").ravel()

    def matches(self, texts: pd.Series) -> pd.DataFrame:
        """Number of words and longest matches of each text of one shard."""
        numbers, sizes = [], []
        for text in texts:
            words = words_of(text)
            sizes.append(len(words))
            numbers.append(np.fromiter(map(self.number.get, words, [0] * len(words)), np.uint32, len(words)))
            numbers.append(np.zeros(1, np.uint32))
        found: list[list[dict]] = [[] for _ in sizes]
        if len(self.item) and sizes:
            shard = np.concatenate(numbers)
            first = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
            self._search(shard, first, found)
        return pd.DataFrame({"n_words": sizes, "matches": found})

    def _search(self, shard: np.ndarray, first: np.ndarray, found: list[list[dict]]) -> None:
        # A suffix can only match as far as its words occur in the benchmark at all.
        gaps = np.flatnonzero(shard == 0)
        places = np.flatnonzero(shard)
        known = gaps[np.searchsorted(gaps, places)] - places
        places, known = places[known >= self.least], known[known >= self.least]
        if not len(places):
            return
        steps = np.arange(self.depth)
        rows = np.where(steps < known[:, None], shard[np.minimum(places[:, None] + steps, len(shard) - 1)], 0).astype(">u4")
        keys = self.keys(rows)
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        start, stop = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        count = stop - start
        if not count.sum():
            return
        query = np.repeat(np.arange(len(count)), count)
        place = places[np.repeat(start - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())]
        item, shift = self.item[query], place - self.at[query]
        order = np.lexsort((place, shift, item))
        query, place, item, shift = query[order], place[order], item[order], shift[order]
        document = np.searchsorted(first, place, "right") - 1
        new = np.ones(len(place), bool)  # matches that follow on one another are one longer match
        new[1:] = (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(place) != 1) | (np.diff(document) != 0)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(new)) - 1
        for b, e in zip(begin.tolist(), end.tolist()):
            d = int(document[b])
            found[d].append(
                {
                    "item_id": self.ids[int(item[b])],
                    "item_word": int(self.at[query[b]]),
                    "word": int(place[b] - first[d]),
                    "words": int(place[e] - place[b] + self.length[query[e]]),
                }
            )


def _covered(matches: Column) -> Column:
    """Words of a text inside any of its matches."""
    return F.aggregate(
        F.sort_array(F.transform(matches, lambda m: F.struct(m["word"].alias("a"), (m["word"] + m["words"]).alias("b")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, m: F.struct(
            (acc["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(m["a"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], m["b"]).alias("end"),
        ),
        lambda acc: acc["n"].cast("long"),
    )


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    min_share: float = 0.05,
    block_bytes: int = 32_000_000,
    result: str = "overlap",
) -> DataFrame:
    """``documents`` with a column ``result``: n_words, n_hit, matches, contaminated.

    A document is contaminated when matches cover at least ``min_share`` of its words. The
    benchmark is looked up in blocks of about ``block_bytes``, one after another: each is sent to
    the tasks, and what it matches is written beside the documents to the shared checkpoint
    folder before the next one, so driver and tasks hold one block at a time.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    names = [f"_{result}_{i}" for i in range(blocks)]
    for block, name in enumerate(names):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        shared = documents.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        documents = documents.withColumn(name, _looked_up(shared, window)(F.col(text)))
        if block + 1 < blocks:
            documents = cut_lineage(documents)
            shared.unpersist()
    matches = F.concat(*(F.col(f"{n}.matches") for n in names))
    n_words, n_hit = F.col(f"{names[0]}.n_words"), _covered(matches)
    share = int(round(1 / min_share))
    return (
        documents.withColumn(result, F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"), matches.alias("matches")))
        .withColumn(
            result,
            F.col(result).withField(
                "contaminated", (F.col(f"{result}.n_hit") > 0) & (share * F.col(f"{result}.n_hit") >= F.col(f"{result}.n_words"))
            ),
        )
        .drop(*names)
    )


def _looked_up(shared, window: int):
    made = {}

    @F.pandas_udf(f"n_words long, matches array<struct<{re.sub(r'(\w+) (\w+)', r'\1:\2', MATCH)}>>")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        if "suffixes" not in made:
            made["suffixes"] = Suffixes(shared.value, window)
        return made["suffixes"].matches(texts)

    return look_up.asNondeterministic()
