"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a maximal stretch that keeps a period: words ``period`` apart are equal, it is at least
twice the period long, and neither neighbour continues it. Every run starts a repetition of a
Lyndon word, so each place's longest Lyndon word, in both alphabetical orders, proposes one
period; how far it holds to the right and left follows from common extensions. Those are
looked up in constant time: suffix trees of the words and of their reversal are built online,
and the deepest common ancestor of two leaves, a range minimum over the tree's Euler tour,
is their common extension.

Words that belong to no repetition cost little: a run of ``min_length`` words repeats some
shorter sequences near by, so only stretches that do go into a tree, joined by separators.
Memory follows the longest such stretch of one text, not the text or table.

Null and empty texts have no runs and collapse to empty text. Equal rows give equal results, an
empty table gives an empty one, and all other columns are passed on as they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 12
# Stretches are put into one tree until it holds so many words.
TREE_WORDS = 20_000
# Texts are searched for stretches together until they hold so many words.
TEXT_WORDS = 200_000


class SuffixTree:
    """Suffix tree of a sequence of numbers whose last one occurs nowhere else."""

    def __init__(self, values: list[int]):
        self.values = values
        self._grow()
        self._tour()

    def _grow(self) -> None:
        """Ukkonen's construction: each new value extends all suffixes, open leaves by themselves."""
        values, n = self.values, len(self.values)
        start, end, link, edges = [0], [0], [0], [{}]
        node, edge, length, pending = 0, 0, 0, 0
        for i, value in enumerate(values):
            pending += 1
            inner = 0
            while pending:
                if not length:
                    edge = i
                at = edges[node].get(values[edge])
                if at is None:
                    edges[node][values[edge]] = len(start)
                    start.append(i), end.append(n), link.append(0), edges.append(None)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    span = min(end[at], i + 1) - start[at]
                    if length >= span:
                        node, edge, length = at, edge + span, length - span
                        continue
                    if values[start[at] + length] == value:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split, leaf = len(start), len(start) + 1
                    middle = start[at] + length
                    start.append(start[at]), end.append(middle), link.append(0), edges.append({value: leaf, values[middle]: at})
                    start.append(i), end.append(n), link.append(0), edges.append(None)
                    edges[node][values[edge]] = split
                    start[at] = middle
                    if inner:
                        link[inner] = split
                    inner = split
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        self._start, self._end, self._edges = start, end, edges

    def _tour(self) -> None:
        """Walk the tree: the depth at every step, where each suffix's leaf comes, and a table
        of minimum depths over spans of 1, 2, 4, ... steps."""
        n, start, end, edges = len(self.values), self._start, self._end, self._edges
        depths, leaf_at = [0], [0] * n
        todo = [(child, 0) for child in edges[0].values()]
        while todo:
            node, above = todo.pop()
            if node < 0:
                depths.append(above)
                continue
            depth = above + end[node] - start[node]
            depths.append(depth)
            if edges[node] is None:
                leaf_at[n - depth] = len(depths) - 1
                depths.append(above)
            else:
                todo.append((-1, above))
                todo += [(child, depth) for child in edges[node].values()]
        self._leaf_at = np.array(leaf_at)
        self._least = [np.array(depths, np.int32)]
        while 2 << (len(self._least) - 1) <= len(depths):
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def ranks(self, turned: bool = False) -> list[int]:
        """Every suffix's rank in alphabetical order; ``turned`` reverses the alphabet. A suffix
        comes after its own beginnings in both."""
        n, start, end, edges = len(self.values), self._start, self._end, self._edges
        last = self.values[-1]
        found, rank, todo = [0] * n, 0, [(0, 0)]
        while todo:
            node, above = todo.pop()
            depth = above + end[node] - start[node]
            below = edges[node]
            if below is None:
                found[n - depth] = rank
                rank += 1
                continue
            keys = sorted(below, reverse=not turned)
            if turned and last in below:
                keys.remove(last)
                keys.append(last)
            todo += [(below[key], depth) for key in keys]
        return found

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes at ``a`` and ``b`` (never equal)."""
        one, two = self._leaf_at[a], self._leaf_at[b]
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp(high - low + 1.0)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << k) + 1])
        return out


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For every place the next one with a smaller rank, else the end."""
    found, waiting = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            found[waiting.pop()] = i
        waiting.append(i)
    return np.array(found, np.int64)


def runs(values: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs of at least ``min_length`` values (0 or more each): rows (start, length, period), sorted."""
    n = len(values)
    # An end mark smaller than all values closes the sequence and its reversal.
    forward = SuffixTree([*(values + 1).tolist(), 0])
    backward = SuffixTree([*(values[::-1] + 1).tolist(), 0])
    # A place's longest Lyndon word ends where the next smaller suffix starts.
    stops = np.concatenate([_next_smaller(forward.ranks(turned)[:n]) for turned in (False, True)])
    starts = np.tile(np.arange(n), 2)
    inside = stops < n
    starts, stops = starts[inside], stops[inside]
    period = stops - starts
    left = np.zeros(len(starts), np.int64)
    behind = starts > 0
    left[behind] = backward.common(n - starts[behind], n - stops[behind])
    length = left + period + forward.common(starts, stops)
    long = length >= np.maximum(min_length, 2 * period)
    return np.unique(np.stack([starts - left, length, period], axis=1)[long], axis=0)


def _repeating(values: np.ndarray, part: np.ndarray, min_length: int) -> np.ndarray:
    """For every value the number of its repeating stretch, 0 outside of them.

    A run of length n and period p repeats each of its sequences of half of ``min_length`` at
    distance p, so these cover it without a gap. ``part`` numbers the texts; a stretch lies in
    one text, and what repeats only outside of its stretch is dropped until nothing changes.
    """
    size = -(-min_length // 2)
    n = len(values) - size + 1
    if n < 2:
        return np.zeros(len(values), np.int64)
    gram = np.zeros(n, np.uint64)
    for k in range(size):
        gram = (gram ^ values[k : k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
    places = np.flatnonzero(part[:n] == part[size - 1 :])
    stretch = part
    while len(places):
        order = places[np.lexsort((gram[places], stretch[places]))]
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = ((gram[order[1:]] == gram[order[:-1]]) & (stretch[order[1:]] == stretch[order[:-1]]))
        kept = np.sort(order[same[1:] | same[:-1]])
        edge = np.zeros(len(values) + 1, np.int64)
        np.add.at(edge, kept, 1)
        np.add.at(edge, kept + size, -1)
        covered = np.cumsum(edge[:-1]) > 0
        first = covered & (np.append(True, ~covered[:-1]) | np.append(True, part[1:] != part[:-1]))
        stretch = np.where(covered, np.cumsum(first), 0)
        if len(kept) == len(places):
            return stretch
        places = kept
    return np.zeros(len(values), np.int64)


def runs_of_texts(texts: list[np.ndarray], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """The runs of each text, given as numbers of its words."""
    sizes = np.array([len(t) for t in texts], np.int64)
    offset = np.cumsum(sizes) - sizes
    values = np.concatenate([np.zeros(0, np.int64), *texts])
    stretch = _repeating(values, np.repeat(np.arange(1, len(texts) + 1), sizes), min_length)
    places = np.flatnonzero(stretch)
    found = [np.zeros((0, 3), np.int64)]
    begin = 0
    while begin < len(places):
        # Whole stretches, until the tree is large enough.
        last = stretch[places[min(begin + TREE_WORDS, len(places)) - 1]]
        stop = int(np.searchsorted(stretch[places], last, "right"))
        at = places[begin:stop]
        new = np.flatnonzero(np.diff(stretch[at])) + 1
        # A separator is a number of its own, so no run crosses it.
        joined = np.insert(values[at], new, values.max() + 1 + np.arange(len(new)))
        inside = runs(np.unique(joined, return_inverse=True)[1], min_length)
        inside[:, 0] = np.insert(at, new, 0)[inside[:, 0]]
        found.append(inside)
        begin = stop
    every = np.concatenate(found)
    owner = np.searchsorted(offset, every[:, 0], "right") - 1
    every[:, 0] -= offset[owner]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [every[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _collapsed(words: list[str], found: np.ndarray) -> str:
    """The words joined by spaces, without the repetitions that follow a run's first period."""
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, found[:, 0] + found[:, 2], 1)
    np.add.at(edge, found[:, 0] + found[:, 1], -1)
    again = np.cumsum(edge[:-1]) > 0
    return " ".join(w for w, drop in zip(words, again.tolist()) if not drop) if again.any() else " ".join(words)


def repetitions(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """What repeats in a text, word by word: a struct of ``runs``, an array of (start, length,
    period) in words, and ``collapsed``, the text with each run cut to its first period."""

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows, waiting, n = [], [], 0
        numbers: dict[str, int] = {}

        def finish() -> None:
            coded = [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) for words in waiting]
            for words, each in zip(waiting, runs_of_texts(coded, min_length)):
                rows.append((each[:, 0], each[:, 1], each[:, 2], _collapsed(words, each)))
            waiting.clear()
            numbers.clear()

        for text in texts:
            # Only these six are white space here; str.split() alone knows more.
            words = [w.decode() for w in (text or "").encode().split()]
            waiting.append(words)
            n += len(words)
            if n >= TEXT_WORDS:
                finish()
                n = 0
        finish()
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    s = found(text)
    return F.struct(
        F.arrays_zip(s["start"].alias("start"), s["length"].alias("length"), s["period"].alias("period")).alias("runs"),
        s["collapsed"].alias("collapsed"),
    )
