"""Quality classifier: gradient-boosted trees over statistics of whole texts.

The statistics of all documents are computed in parallel; the trees are grown from those of
at most ``max_examples`` labelled documents and applied to arrays of rows. Null texts count
as empty and are scored like any other. Repeated documents get equal scores. Labels other
than 0 and 1 are ignored; without labels every score is the neutral 0.5.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from panelcraft.llm.trees import Forest, cut_points, grow, stacked, to_bins
from panelcraft.session import cut_lineage

SYMBOLS = re.compile(r"[#*$%&|<>]")
MARKS = re.compile(r"[!?;:]")
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
KEEP_SCORE = 0.7


def statistics(text: str | None) -> list[float]:
    """What the trees look at: shares and means over the whole text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = len(words) - 4
    return [
        math.log1p(len(words)),
        sum(map(len, words)) / n,
        len(SYMBOLS.findall(text)) / n,
        len(MARKS.findall(text)) / n,
        (size - len(data.translate(None, UPPER))) / size,
        (size - len(data.translate(None, DIGITS))) / size,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(zip(words, words[1:], words[2:], words[3:], words[4:]))) / windows if windows > 0 else 0.0,
        1 - len(set(lines)) / len(lines) if lines else 0.0,
        math.log1p(len(words) / max(1, len(lines))),
        math.log1p(max(map(len, words), default=0)),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([np.array(statistics(t)) for t in texts], dtype=object)


def boost(values: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2) -> tuple[Forest, float]:
    """Trees and a start value whose sum is the log odds of label 1."""
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    start = math.log(share / (1 - share))
    cuts = cut_points(values, 64)
    binned, odds, trees = to_bins(values, cuts), np.full(len(values), start), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        feature, threshold, leaf = grow(binned, cuts, chance - labels, chance * (1 - chance), depth)
        trees.append((feature, threshold, rate * leaf))
        odds += stacked(trees[-1:]).total(values)
    return stacked(trees), start


class QualityModel:
    """A trained classifier; ``score`` gives the chance of label 1."""

    def __init__(self, model: tuple[Forest, float] | None):
        self.model = model

    @classmethod
    def train(cls, stats: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "quality", max_examples: int = 200_000) -> QualityModel:
        """Learn from rows of ``stats`` (id, ``stats``) that ``labels`` marks 0 or 1.

        Above ``max_examples`` labelled rows, those with the smallest hash of the id are taken.
        """
        known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_column), F.col(label).cast("int").alias("_label"))
        rows = stats.select(id_column, "stats").join(known, id_column)
        sample = rows.orderBy(F.xxhash64(id_column), "_label", "stats").limit(max_examples).select("stats", "_label").toArrow().to_pandas()
        if not len(sample):
            return cls(None)
        return cls(boost(np.stack(sample["stats"].to_numpy()), sample["_label"].to_numpy(float)))

    def score(self, stats: Column) -> Column:
        if self.model is None:
            return F.lit(0.5)
        trees, start = self.model

        @F.pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            return pd.Series(1 / (1 + np.exp(-start - trees.total(np.stack(rows.to_numpy())))))

        return scored.asNondeterministic()(stats)

    def score_texts(self, text: Column) -> Column:
        """The score of whole texts, measured and judged in one step."""
        if self.model is None:
            return F.lit(0.5)
        trees, start = self.model

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype=float)
            return pd.Series(1 / (1 + np.exp(-start - trees.total(np.array([statistics(t) for t in texts])))))

        return scored.asNondeterministic()(text)


def in_training(id_column: str, folds: int = 4, held_out: int = 2) -> Column:
    """Whether a document may be learned from: its id's checksum is not in the held-out fold."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds != held_out


def score_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``held_out``, ``score`` and ``predicted``; held-out labels are never learned from."""
    stats = cut_lineage(documents.select(F.col(id_column), text_statistics(F.col(text)).alias("stats")))
    model = QualityModel.train(stats, labels.where(in_training(id_column)), id_column)
    return (
        stats.withColumn("score", model.score(F.col("stats")))
        .select(id_column, (~in_training(id_column)).alias("held_out"), "score")
        .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
    )


def keep_good(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents the classifier accepts, all columns as they are; without usable labels, all documents."""
    stats = cut_lineage(documents.select(F.col(id_column), text_statistics(F.col(text)).alias("stats")))
    model = QualityModel.train(stats, labels.where(in_training(id_column)), id_column)
    if model.model is None:
        return documents
    scored = documents.withColumn("_score", model.score_texts(F.col(text)))
    return scored.where(F.col("_score") >= KEEP_SCORE).drop("_score")
