"""Proportional allocation of ``Both`` totals to Male and Female.

Each total of a state and year is split by that state-year's population
share, the male part rounded half to even and the female part taking the
remainder, so the total is kept. The parts are added to any reported Male
and Female counts. Written as one join against the weight table and one
aggregate; no per-row lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.functions import round_half_even, share_with_fallback, truncate
from panelcraft.operators.panel import unpivot_members


@dataclass(frozen=True)
class SplitPolicy:
    """How a total is split.

    fallback_share     male share without usable weights
    zero_weight_share  male share when both weights exist but sum to 0 or less (None: the fallback)
    truncate_female    truncate the female remainder toward zero
    """

    fallback_share: float = config.FALLBACK_MALE_SHARE
    zero_weight_share: float | None = None
    truncate_female: bool = False


STANDARD = SplitPolicy()
RESILIENT = SplitPolicy(zero_weight_share=config.RESILIENT_ZERO_WEIGHT_SHARE, truncate_female=True)


def totals(sums: DataFrame, value: str = "count") -> DataFrame:
    """The ``Both`` sums as (state, year, total)."""
    return sums.filter(F.col("sex") == config.BOTH).select("state", "year", F.col(value).alias("total"))


def members(sums: DataFrame, value: str = "count") -> DataFrame:
    """The Male and Female sums as (state, year, sex, count)."""
    return sums.filter(F.col("sex").isin(config.MALE, config.FEMALE)).select(
        "state", "year", "sex", F.col(value).alias("count")
    )


def lookup_weights(total_rows: DataFrame, weights: DataFrame, broadcast_weights: bool = False) -> DataFrame:
    """Attach the Male and Female weight of the same state and year to every total.

    ``weights`` is wide (state, year, Male, Female). Set ``broadcast_weights`` only
    when the weight table has a known bound, such as a panel over a fixed domain.
    """
    w = weights.select(
        "state", "year", F.col(config.MALE).alias("male_weight"), F.col(config.FEMALE).alias("female_weight")
    )
    if broadcast_weights:
        w = F.broadcast(w)
    return total_rows.join(w, ["state", "year"], "left")


def with_share(looked_up: DataFrame, policy: SplitPolicy = STANDARD) -> DataFrame:
    """Add ``male_share`` from the weights, with the policy's fallbacks."""
    return looked_up.withColumn(
        "male_share",
        share_with_fallback("male_weight", "female_weight", policy.fallback_share, policy.zero_weight_share),
    )


def split_parts(shared: DataFrame, policy: SplitPolicy = STANDARD) -> DataFrame:
    """Whole male part ``round_half_even(total * share)``; the female part is the rest."""
    male = round_half_even(F.col("total") * F.col("male_share"))
    female = F.col("total") - F.col("male")
    if policy.truncate_female:
        female = truncate(female)
    return shared.withColumn("male", male).withColumn("female", female)


def allocated_rows(parts: DataFrame) -> DataFrame:
    """One row per split total and member sex, in column ``count``."""
    wide = parts.select("state", "year", F.col("male").alias(config.MALE), F.col("female").alias(config.FEMALE))
    return unpivot_members(wide, (config.MALE, config.FEMALE), "count")


def allocation_steps(
    sums: DataFrame,
    weights: DataFrame,
    policy: SplitPolicy = STANDARD,
    value: str = "count",
    broadcast_weights: bool = False,
) -> DataFrame:
    """Totals with their weights, share and parts (state, year, total, ..., male, female)."""
    return split_parts(with_share(lookup_weights(totals(sums, value), weights, broadcast_weights), policy), policy)


def allocate_totals(
    sums: DataFrame,
    weights: DataFrame,
    policy: SplitPolicy = STANDARD,
    value: str = "count",
    broadcast_weights: bool = False,
) -> DataFrame:
    """Reported Male/Female sums plus the allocated parts of the ``Both`` sums,
    per (state, year, sex). Other labels are dropped.

    Law: per state and year, Male + Female = reported Male + reported Female + Both.
    """
    parts = allocated_rows(allocation_steps(sums, weights, policy, value, broadcast_weights))
    both = members(sums, value).unionByName(parts)
    return both.groupBy("state", "year", "sex").agg(F.sum("count").alias("count"))


def fill_gaps_only(sums: DataFrame, weights: DataFrame, policy: SplitPolicy = STANDARD, value: str = "count", broadcast_weights: bool = False) -> DataFrame:
    """Like ``allocate_totals``, but a ``Both`` total is split only for a state and year
    that reports neither a Male nor a Female count; otherwise the reported counts stand alone."""
    reported = members(sums, value)
    has_members = reported.select("state", "year").distinct()
    gap_totals = sums.join(has_members, ["state", "year"], "left_anti")
    parts = allocated_rows(allocation_steps(gap_totals, weights, policy, value, broadcast_weights))
    return reported.unionByName(parts).groupBy("state", "year", "sex").agg(F.sum("count").alias("count"))
