"""Quality rules: an ordered list of readable threshold rules, learned from labelled documents.

``text_statistics`` measures whole texts with built-in functions. ``learn_rules`` covers the
low-quality examples one rule after another: each rule grows by the condition that gains
most on two thirds of the examples, is cut back on the remaining third, and is kept only if
it is precise there. ``verdict`` turns the list into one conditional expression.

Null texts count as texts without words. Empty tables give empty results; without labels of
both kinds no rule is learned and only the fixed base checks reject.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines", "n_stutters")
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` (above) or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def _left_after(text: Column, pattern: str) -> Column:
    """Code points of ``text`` left when every match of ``pattern`` is taken out."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words inside a window of five words that occurs twice or more in the text."""

    def covered(grams: Column) -> Column:
        # Sorted by words, equal windows are neighbours; sorted by place, each repeated
        # window adds the words up to the next one, five at most.
        at = lambda i: F.try_element_at(grams, i)["gram"]
        repeated = F.filter(grams, lambda g, i: (g["gram"] == F.when(i > 0, at(i))) | (g["gram"] == at(i + F.lit(2))))
        places = F.sort_array(F.transform(repeated, lambda g: g["place"]))
        return _with(
            places,
            lambda p: F.aggregate(
                p,
                F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda acc, x: F.struct((acc["n"] + F.least(F.lit(WINDOW), x - acc["last"])).alias("n"), x.alias("last")),
                lambda acc: acc["n"].cast("long"),
            ),
        )

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - F.lit(WINDOW - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        grams = F.sort_array(
            F.transform(starts, lambda i: F.struct(F.array_join(F.slice(w, i, WINDOW), " ").alias("gram"), i.alias("place")))
        )
        # Distinct hashes prove distinct windows, which spares most texts the sort.
        some = _with(hashes, lambda h: F.size(F.array_distinct(h)) < F.size(h))
        return F.when(F.size(w) <= WINDOW, 0).when(some, _with(grams, covered)).otherwise(0).cast("long")

    return _with(words, count)


def text_statistics(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """The columns ``keep`` and the statistics of each row's whole text."""
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(content, SPACE + "+"), "")
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return df.select(
        *keep,
        _with(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n"),
                _repeat_words(w).alias("repeated"),
                F.size(F.filter(w, lambda x, i: x == F.try_element_at(w, F.nullif(i, F.lit(0))))).cast("long").alias("stutters"),
            ),
        ).alias("_words"),
        _left_after(content, SPACE + "+").alias("word_chars"),
        _left_after(content, r"[^#*$%&|<>]+").alias("n_symbols"),
        _left_after(content, r"[^A-Z]+").alias("n_upper"),
        _left_after(content, r"[^!?;:]+").alias("n_marks"),
        _with(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))).alias("_lines"),
    ).select(
        *keep,
        F.col("_words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("_lines.n") - F.col("_lines.distinct")).alias("n_dup_lines"),
        F.col("_words.repeated").alias("n_repeat_words"),
        "n_upper",
        "n_marks",
        F.col("_lines.n").alias("n_lines"),
        F.col("_words.stutters").alias("n_stutters"),
    )


def with_ratios(stats: DataFrame) -> DataFrame:
    """Add the ratios that rules may test."""
    return stats.withColumns({name: F.col(a) / F.greatest(F.col(b), F.lit(1)) for name, (a, b) in RATIOS.items()})


def base_failed() -> Column:
    """Fixed checks before any learned rule: too few words or too much repetition."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _all(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule))


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that fits rejects."""
    if not rules:
        return F.lit(True)
    chain = F.when(_all(rules[0]), False)
    for rule in rules[1:]:
        chain = chain.when(_all(rule), False)
    return chain.otherwise(True)


def learn_rules(
    examples: DataFrame,
    label: str,
    features: tuple[str, ...] = tuple(RATIOS),
    max_rules: int = 8,
    max_conditions: int = 3,
    bins: int = 64,
    min_precision: float = 0.9,
    min_cover: int = 5,
) -> list[Rule]:
    """Learn rules that recognise rows whose ``label`` is 0, from all rows of ``examples``.

    Rows without a label are ignored. Every step is one aggregation over the examples; only
    counts per feature and threshold reach the driver.
    """
    known = examples.where(F.col(label).isin(0, 1))
    steps = [i / bins for i in range(1, bins)]
    cuts_row = known.agg(*(F.percentile_approx(f, steps, 10_000).alias(f) for f in features)).first()
    values = {f: sorted(set(cuts_row[f] or [])) for f in features}
    # Half way between values seen, so that a rule keeps its distance from the good examples.
    cuts = {f: [(a + b) / 2 for a, b in pairwise(v)] for f, v in values.items()}
    if not any(cuts.values()):
        return []

    def bin_of(feature: str) -> Column:
        passed = F.filter(F.array(*map(F.lit, cuts[feature])), lambda cut: cut < F.col(feature))
        return F.struct(F.lit(feature).alias("feature"), F.size(passed).alias("bin"))

    table = cut_lineage(
        known.select(
            *features,
            (F.col(label) == 0).alias("bad"),
            (F.pmod(F.xxhash64(*examples.columns), F.lit(3)) < 2).alias("grow"),
            F.array(*(bin_of(f) for f in features if cuts[f])).alias("bins"),
        )
    )

    def counts(where: Column) -> tuple[int, int]:
        row = table.where(where).agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
        return row[0], row[1]

    def best_condition(inside: Column, bad: int, good: int) -> tuple[Condition, int, int] | None:
        rows = (
            table.where(inside)
            .select("bad", F.explode("bins").alias("b"))
            .groupBy("b.feature", "b.bin")
            .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
            .collect()
        )
        found = None
        for f in sorted({r["feature"] for r in rows}):
            at = {r["bin"]: (r["bad"], r["good"]) for r in rows if r["feature"] == f}
            low_bad = low_good = 0
            for i, cut in enumerate(cuts[f]):
                low_bad, low_good = low_bad + at.get(i, (0, 0))[0], low_good + at.get(i, (0, 0))[1]
                for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    if b < min_cover or b + g == bad + good:
                        continue
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                    if found is None or gain > found[0]:
                        found = (gain, Condition(f, above, float(cut)), b, g)
        return found[1:] if found and found[0] > 1e-9 else None

    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < max_rules:
        growing, rule = left & F.col("grow"), ()
        bad, good = counts(growing)
        while bad >= min_cover and good and len(rule) < max_conditions:
            found = best_condition(growing, bad, good)
            if found is None:
                break
            condition, bad, good = found
            rule, growing = (*rule, condition), growing & condition.column()
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        pruning = table.where(left & ~F.col("grow")).agg(
            *(F.count_if(_all(r) & (F.col("bad") == F.lit(b))) for r in shorter for b in (True, False))
        ).first()
        precision = lambda n: pruning[2 * n] / max(1, pruning[2 * n] + pruning[2 * n + 1])
        worth = lambda n: (pruning[2 * n] + 1) / (pruning[2 * n] + pruning[2 * n + 1] + 2)
        best = max(range(len(shorter)), key=lambda n: (worth(n), -n))
        if precision(best) < min_precision:
            break
        rules.append(shorter[best])
        left = left & ~_all(shorter[best])
    return rules


def judge_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` of every document.

    Texts are read once; learning and judging use the small table of statistics.
    """
    stats = with_ratios(cut_lineage(text_statistics(documents, text, id_column))).withColumn("base_failed", base_failed())
    known = labels.select(F.col(id_column), F.col(label).alias("_label"))
    rules = learn_rules(stats.where(~F.col("base_failed")).join(known, id_column), "_label")
    return stats.select(
        id_column, *STATISTICS[:5], "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept"), *STATISTICS[5:]
    )
