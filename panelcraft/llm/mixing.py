"""Language-model scores by mixing predictors, beside a plain word-frequency score.

Texts are spelled bit by bit, every word where it stands. For every bit, several contexts (the
last bytes of the word, and all of it so far) say how often a one followed them in the training
texts. A mixer adds these opinions with weights that depend on the bit's position. The weights
are corrected after every byte and kept from word to word of a text, so contexts that predict a
text well gain weight. The chances of all bits together are the text's.

Tasks hold the short contexts and the most frequent words, whose number is limited. What the
other words need is worked out once for each word, and joined to the texts that have it.

Texts are lower-cased (A-Z), taken as words with single spaces, and closed by an end mark;
null texts count as empty. Repeated documents count each time. Without training texts every
bit costs one bit.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.session import cut_lineage

#: Stands for all bytes from the start of the word.
WHOLE = 99
#: Bytes in each context; none reaches beyond the start of the word.
ORDERS = (1, 2, 4, WHOLE)
START_WEIGHTS = (0.0, 0.05, 0.3, 0.65)
STRETCH = 16.0
RATE = 0.005
END = b"\n"
PAD = b"\n" * 8
LANES = 1024
#: Log odds of a bit stay within this, so that a surprise has a price.
SUREST = np.float32(10)
#: Bytes of texts scored at a time, which bounds a task's memory.
BUNDLE_BYTES = 8 << 20
#: Added to the bytes of each text, as short texts need memory too.
TEXT_COST = 64
MAX_HELD_WORDS = 500_000
#: Words whose counts and contexts every task holds; those of all others are joined to the texts.
MAX_SHARED_WORDS = 200_000
#: Words that share this many first bytes meet in one task, which counts their longer beginnings.
STEM = 4
#: Words handled at a time when their contexts are counted or looked up.
STEM_WORDS = 50_000
#: For a byte that shares its first bits with a known one: those opinions hold, the next is reversed, the rest are open.
SHARED_BITS = np.array([[1] * k + [-1] * (k < 8) + [0] * (7 - k) for k in range(9)] + [[0] * 8], np.int8)
BITS_SHARED = np.array([8 - n.bit_length() for n in range(256)] + [9])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _keys(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _codes(words: list[bytes], order: int) -> np.ndarray:
    """For each byte of the words and the space after each: its context and itself, as one number."""
    data = np.frombuffer(PAD + b" ".join([*words, b""]), np.uint8).astype(np.int64)
    width = len(data) - len(PAD)
    if order == WHOLE:
        size = np.array([len(w) + 1 for w in words], np.int64)
        begins = np.cumsum(size) - size
        factors = np.cumprod(np.full(size.max(initial=0), 0x9E3779B97F4A7C15, np.uint64))
        parts = (data[len(PAD) :].astype(np.uint64) + np.uint64(1)) * factors[np.arange(width) - np.repeat(begins, size)]
        before = np.cumsum(parts) - parts
        before = (before - np.repeat(before[begins], size)) * np.uint64(0xBF58476D1CE4E5B9)
        return (before >> np.uint64(9)).astype(np.int64) << 8 | data[len(PAD) :]
    code = np.zeros(width, np.int64)
    for back in range(order, 0, -1):
        byte = data[len(PAD) - back :][:width]
        code = (code << 8 | byte) * (byte > 32)
    return code << 8 | data[len(PAD) :]


def _beyond_stem(words: list[bytes]) -> np.ndarray:
    """For each byte of the words and the space after each: whether a whole stem stands before it."""
    size = np.array([len(w) + 1 for w in words], np.int64)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) >= STEM


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of one task's texts, and how often each occurs in its training texts."""
    counter: Counter[bytes] = Counter()

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"key": _keys(list(counter)), "word": list(counter), "n": list(counter.values())})

    for batch in batches:
        for text, learned in zip(batch["text"], batch["learned"]):
            words = [*_words(text), END]
            counter.update(words if learned else dict.fromkeys(words, 0))
        if len(counter) >= MAX_HELD_WORDS:
            yield counted()
            counter.clear()
    if counter:
        yield counted()


def _count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each byte follows each short context in the given words, each taken n times."""
    for batch in batches:
        words = batch["word"].tolist()
        times = np.repeat(batch["n"].to_numpy(), batch["word"].map(len) + 1)
        for order in ORDERS:
            short = ~_beyond_stem(words) if order == WHOLE else slice(None)
            codes, at = np.unique(_codes(words, order)[short], return_inverse=True)
            yield pd.DataFrame({"bytes": order, "code": codes, "n": np.bincount(at, times[short]).astype(np.int64)})


def _judge_endings(group: pa.Table) -> pa.Table:
    """What the whole beginning of each word says for each of its bytes after the stem."""
    words, n = group["word"].to_pylist(), group["n"].to_numpy()
    size = np.array([len(w) + 1 for w in words], np.int64)
    beyond = _beyond_stem(words)
    codes, times = _codes(words, WHOLE)[beyond], np.repeat(n, size)[beyond]
    known, at = np.unique(codes[times > 0], return_inverse=True)
    said = _said(_opinions(known, np.bincount(at, times[times > 0]).astype(np.int64)), codes)
    ends = np.cumsum([0, *np.maximum(size - STEM, 0) * 8]).astype(np.int32)
    endings = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(said.tobytes())])
    return group.select(["key", "word", "n"]).append_column("said", endings)


def count_words(documents: DataFrame, text: str = "text", training: Column | None = None) -> DataFrame:
    """Every word of ``documents``: key, word, its count n where ``training`` holds, and what is said of its ending."""
    learned = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    rows = documents.select(F.col(text).alias("text"), learned.alias("learned")).mapInPandas(_count_words, "key long, word binary, n long")
    words = cut_lineage(rows.groupBy("key", "word").agg(F.sum("n").alias("n")))
    groups = words.count() // STEM_WORDS + 1
    stem = F.pmod(F.xxhash64(F.substring("word", 1, STEM)), F.lit(groups))
    return cut_lineage(words.groupBy(stem.alias("stem")).applyInArrow(_judge_endings, "key long, word binary, n long, said binary"))


def _opinions(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted codes, and for each bit of their bytes the log odds of that bit, as small integers."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    out = np.zeros((len(codes), 8), np.int8)

    def alike(bits: int) -> np.ndarray:
        """Per code, the counts of all codes that differ from it in the last ``bits`` bits only."""
        starts = np.flatnonzero(np.diff(codes >> bits, prepend=-1))
        return np.repeat(np.add.reduceat(counts, starts), np.diff(starts, append=len(codes)))

    if len(codes):
        around = alike(8)
        for bit in range(8):
            same = alike(7 - bit)
            out[:, bit] = np.clip(np.round(np.log((same + 0.3) / (around - same + 0.3)) * STRETCH), -127, 127)
            around = same
    return codes, out


def _said(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """What a context order says for each bit of each code's byte."""
    known, opinions = table
    if not len(known):
        return np.zeros((len(codes), 8), np.int8)
    above = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    said = opinions.view(np.int64)[:, 0].take(above)
    new = np.flatnonzero(known.take(above) != codes)
    wanted, above = codes[new], above[new]
    below = np.maximum(above - 1, 0)
    nearest = np.where(known[above] ^ wanted <= known[below] ^ wanted, above, below)
    shared = BITS_SHARED[np.minimum(known[nearest] ^ wanted, 256)]
    said[new] = (opinions[nearest] * SHARED_BITS[shared]).view(np.int64)[:, 0]
    return said.view(np.int8).reshape(-1, 8)


def spell(
    tables: list[tuple[np.ndarray, np.ndarray]],
    words: list[bytes],
    texts: list[np.ndarray],
    told: np.ndarray | None = None,
    endings: np.ndarray | None = None,
) -> np.ndarray:
    """Log chance of each word of each text, one text after the other.

    ``texts`` has the places of their words in ``words``. Many texts are spelled at a time.
    ``endings`` has what is said of the endings of the words marked in ``told``, which the tables lack.
    """
    size = np.array([len(w) + 1 for w in words], np.int64)
    known = np.zeros(size.sum(), bool) if told is None else _beyond_stem(words) & np.repeat(told, size)
    said = np.zeros((len(ORDERS), len(known), 8), np.int8)
    begins = np.cumsum(size) - size
    for i in range(0, len(words), STEM_WORDS):
        some = words[i : i + STEM_WORDS]
        here = slice(begins[i], begins[i] + size[i : i + STEM_WORDS].sum())
        for own, table, order in zip(said, tables, ORDERS):
            wanted = ~known[here] if order == WHOLE else slice(None)
            own[here][wanted] = _said(table, _codes(some, order)[wanted])
    if told is not None:
        said[-1][known] = endings
    for shorter, longer in zip(said, said[1:]):
        np.copyto(longer, shorter, where=longer == 0)  # a context that knows nothing repeats the shorter one
    said = said.view(np.int64)[..., 0]  # the eight bits of a byte, moved as one
    length = np.array([size[t].sum() for t in texts], np.int64)
    order = np.argsort(-length, kind="stable")
    first = np.cumsum([0, *map(len, texts)])
    out = np.zeros(first[-1])
    for i in range(0, len(order), LANES):
        lanes = order[i : i + LANES]
        left = length[lanes]
        own = np.concatenate([texts[t] for t in lanes])
        ends = np.cumsum(size[own])
        place = np.repeat((begins[own] - (ends - size[own])).astype(np.int32), size[own])
        place += np.arange(ends[-1], dtype=np.int32)
        start = np.cumsum(left) - left
        chance = np.empty(len(place), np.float32)
        weights = np.repeat(np.array(START_WEIGHTS, np.float32)[:, None] / STRETCH, 8 * len(lanes), 1).astype(np.float32)
        live = np.searchsorted(-left, -np.arange(left[0]), side="left")
        for at, now in enumerate(live.tolist()):
            here = start[:now] + at
            s, w = said.take(place[here], 1).view(np.int8).astype(np.float32), weights[:, : 8 * now]
            right = np.einsum("kn,kn->n", s, w)
            np.maximum(right, -SUREST, out=right)
            np.minimum(right, SUREST, out=right)
            np.exp(right, out=right)
            miss = 1 / (1 + right)
            right *= miss
            chance[here] = np.multiply.reduce(right.reshape(now, 8).T.copy())
            miss *= np.float32(RATE / STRETCH**2)
            s *= miss
            w += s
        to = np.concatenate([np.arange(first[t], first[t + 1]) for t in lanes])
        out[to] = np.add.reduceat(np.log(chance, out=chance), ends - size[own], dtype=np.float64)
    return out


def _at_most(words: DataFrame, limit: int) -> int:
    """The smallest count that no more than ``limit`` words reach."""
    for row in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        limit -= row["count"]
        if limit < 0:
            return row["n"] + 1
    return 1


def _model(words: DataFrame) -> dict:
    """What every task needs to score texts: short contexts, and the most frequent words with all of theirs."""
    learned = words.where("n > 0")
    total, distinct = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = learned.where(F.col("n") >= _at_most(learned, MAX_SHARED_WORDS)).toArrow().sort_by("key")
    found = learned.select("word", "n").mapInPandas(_count_contexts, "bytes int, code long, n long")
    contexts = found.groupBy("bytes", "code").agg(F.sum("n").alias("n")).toArrow()
    of, codes, times = (contexts[c].to_numpy() for c in ("bytes", "code", "n"))
    tables = [_opinions(codes[of == k], times[of == k]) for k in ORDERS]
    spelled = shared["word"].to_pylist()
    longer, at = np.unique(_codes(spelled, WHOLE)[_beyond_stem(spelled)], return_index=True)
    known, said = np.concatenate([tables[-1][0], longer]), np.concatenate([tables[-1][1], _endings(shared["said"])[at]])
    order = np.argsort(known)
    tables[-1] = known[order], said[order]
    return {"total": total, "distinct": distinct, "keys": shared["key"].to_numpy(), "counts": shared["n"].to_numpy(), "tables": tables}


def _endings(said: pa.ChunkedArray) -> np.ndarray:
    """What is said of the endings of several words, one byte after the other."""
    return np.frombuffer(b"".join(said.to_pylist()), np.int8).reshape(-1, 8)


def _bundled(texts: DataFrame) -> DataFrame:
    """The texts with the number of their bundle. A bundle's texts are of like length, as they are spelled side by side."""
    cost = F.coalesce(F.octet_length("text"), F.lit(0)) + TEXT_COST
    scale = F.floor(F.log2(cost)).cast("int")
    sizes = {r["scale"]: r["bytes"] for r in texts.groupBy(scale.alias("scale")).agg(F.sum(cost.cast("long")).alias("bytes")).collect()}
    bundles = F.array(*[F.lit(sizes.get(k, 0) // BUNDLE_BYTES + 1) for k in range(32)])
    return texts.withColumn("bundle", F.pmod(F.xxhash64("id", "text"), bundles[scale]) * 32 + scale)


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every document from models of the rows where ``training`` holds.

    Columns: the id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities)
    and bits_per_byte. Tasks hold the most frequent words; what is known of all others is
    joined to the bundles of texts that have them.
    """
    words = count_words(documents, text, training)
    built = _model(words)
    model = documents.sparkSession.sparkContext.broadcast(built)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rare_words(batch, model.value["keys"])

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        return _scored(texts, known, model.value)

    texts = _bundled(documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")))
    known = texts.select("bundle", "text").mapInArrow(rare, "bundle long, key long").join(words.select("key", "n", "said"), "key")
    schema = (
        f"id {documents.schema[id_column].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double, bits_per_byte double"
    )
    scored = texts.groupBy("bundle").cogroup(known.groupBy("bundle")).applyInArrow(score, schema)
    return cut_lineage(scored).withColumnRenamed("id", id_column)


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _numbered(texts: pa.Array | pa.ChunkedArray) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct words of the texts, and for each text the places of its words among them."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    places = []
    for text in texts:
        words = [*_words(text.as_py()), END]
        places.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    return list(number), places


def _rare_words(batch: pa.RecordBatch, shared: np.ndarray) -> pa.RecordBatch:
    """The words of each bundle's texts that tasks do not hold."""
    words, texts = _numbered(batch["text"])
    keys = _keys(words)
    rare = ~_look_up(shared, keys)[1]
    bundles, at = np.unique(batch["bundle"].to_numpy(), return_inverse=True)
    own = np.concatenate([t[rare[t]] + i * len(words) for t, i in zip(texts, at.tolist())] or [np.zeros(0, np.int64)])
    bundle, word = np.divmod(np.unique(own), max(len(words), 1))
    return pa.RecordBatch.from_pydict({"bundle": bundles[bundle], "key": keys[word]})


def _scored(rows: pa.Table, known: pa.Table, model: dict) -> pa.Table:
    words, texts = _numbered(rows["text"])
    keys = _keys(words)
    at, shared = _look_up(model["keys"], keys)
    counts = np.zeros(len(words), np.int64)
    counts[shared] = model["counts"][at[shared]]
    order = np.argsort(known["key"].to_numpy())
    at, told = _look_up(known["key"].to_numpy()[order], keys)
    at = order[at[told]]
    counts[told] = known["n"].to_numpy()[at]
    spelled = spell(model["tables"], words, texts, told, _endings(known["said"].take(pa.array(at))))
    first = np.cumsum([0, *map(len, texts)])[:-1]
    everywhere = np.concatenate(texts)
    length = np.array([len(t) for t in texts], np.int64)
    size = np.array([len(w) + 1 for w in words], np.int64)
    score = np.add.reduceat(spelled, first) / math.log(10)
    base = np.add.reduceat(np.log10(counts + 1.0)[everywhere], first) - length * math.log10(model["total"] + model["distinct"] + 1)
    columns = [
        rows["id"],
        length,
        np.add.reduceat((counts > 0).astype(np.int64)[everywhere], first),
        np.full(len(texts), model["total"], np.int64),
        base,
        score,
        -score / math.log10(2) / (np.add.reduceat(size[everywhere], first) - 1),
    ]
    return pa.table(columns, names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])
