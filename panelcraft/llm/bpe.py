"""Byte-pair encoding by one pass over each word, and decoding.

For every prefix of a word exactly one token can be the last of the prefix's encoding. The
encoder finds the tokens that end at a prefix with an automaton over the vocabulary, and
takes the one that can follow the last token of the shorter prefix: the pair must be one
that merging would leave apart. Following these last tokens backwards gives the ids that
merging pair by pair would give, in time proportional to the text.

Null texts encode like empty ones, to no ids. Strings of special tokens in a text become
those tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Words with the space before them, as byte-level vocabularies split text.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Text between white space; pieces never reach across.
CHUNKS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
MAX_REMEMBERED = 400_000
ROWS_AT_ONCE = 200


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself where printable."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A vocabulary file of the ``tokenizers`` library, byte-level BPE."""

    def __init__(self, file: str):
        import ahocorasick
        import regex

        spec = json.loads(file)
        letters, vocabulary = _byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.rank[a, b] = rank
            self.halves.setdefault(whole, (a, b, rank))
        self.automaton = ahocorasick.Automaton()
        for i, token in self.bytes_of.items():
            if i in self.halves or len(token) == 1:
                self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.pieces, self.chunks = regex.compile(PIECES).findall, re.compile(CHUNKS).findall
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.size = {i: len(t) for i, t in self.bytes_of.items()}
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart: dict[tuple[int, int], bool] = {}
        self.seen: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of a token at its left (0) or right (1) edge, each with the rank of the merge that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known, part, until = [], token, float("inf")
            while part in self.halves:
                known.append((part, until))
                part, until = self.halves[part][side], self.halves[part][2]
            known.append((part, until))
            self.edges[side][token] = known
        return known

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves token a before token b as they are: no merge across comes first."""
        rank, right_edge = self.rank, self._edge(b, 0)
        for x, left in self._edge(a, 1):
            for y, right in right_edge:
                r = rank.get((x, y))
                if r is not None and r < left and r <= right:
                    return False
        return True

    def _piece(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1")
        last, apart = [-1] * len(text), self.apart
        for end, (length, token) in self.automaton.iter(text):
            if last[end] >= 0:
                continue
            if length <= end:
                pair = last[end - length], token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) > MAX_REMEMBERED:
                        apart.clear()
                    fits = apart[pair] = self._stay_apart(*pair)
                if not fits:
                    continue
            last[end] = token
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self.size[last[end]]
        return ids[::-1]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk as 32-bit numbers, kept for its next occurrence."""
        known = np.array([i for piece in self.pieces(chunk) for i in self._piece(piece)], np.int32).tobytes()
        if len(chunk) < 100:
            if len(self.seen) >= MAX_REMEMBERED:
                self.seen.clear()
            self.seen[chunk] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        ids: list[bytes] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(np.int32(self.special[part]).tobytes())
                continue
            chunks = self.chunks(part)
            known = list(map(self.seen.get, chunks))
            if None in known:
                known = [self._chunk(c) if k is None else k for c, k in zip(chunks, known)]
            ids += known
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Codec:
    """Column functions for one vocabulary; ``file`` defaults to byte_bpe_50k.json in TOKENIZER_DIR."""

    def __init__(self, spark: SparkSession, file: str | None = None):
        with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
            # The worker keeps what it builds from the file beside it, for later tasks.
            self.shared = spark.sparkContext.broadcast({"file": f.read()})

    def encode(self, text: Column) -> Column:
        shared = self.shared

        @F.pandas_udf("array<int>")
        def encoded(texts: pd.Series) -> pd.Series:
            pairs = _built(shared.value)
            return pd.Series([pairs.encode(t or "") for t in texts], dtype=object)

        return encoded.asNondeterministic()(text)

    def round_trip(self, documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """The id of each row, its ``ids`` and the text they decode to, ``decoded``.

        A task holds the results of few rows at a time and uses one Python worker.
        """
        shared = self.shared

        def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = _built(shared.value)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    rows = batch.slice(at, ROWS_AT_ONCE)
                    ids = [pairs.encode(t or "") for t in rows["text"].to_pylist()]
                    yield pa.RecordBatch.from_pydict(
                        {"id": rows["id"], "ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(map(pairs.decode, ids), pa.string())}
                    )

        kind = documents.schema[id_column].dataType.simpleString()
        rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        return rows.mapInArrow(there_and_back, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)

    def decode(self, ids: Column) -> Column:
        shared = self.shared

        @F.pandas_udf("string")
        def decoded(rows: pd.Series) -> pd.Series:
            pairs = _built(shared.value)
            return pd.Series([None if r is None else pairs.decode(r) for r in rows], dtype=object)

        return decoded(ids)


def _built(shared: dict) -> BytePairs:
    if "pairs" not in shared:
        shared["pairs"] = BytePairs(shared["file"])
    return shared["pairs"]
