"""Panel building blocks: the key grid, completion, reshaping and ordering.

The grid has one row per domain cell (8 x 20 x 2 = 320 by default); facts are
cut to the domain and aggregated before they meet it, so every fact side joined
to the grid is bounded by the grid's size and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import config
from panelcraft.config import Domain
from panelcraft.operators.clean import KEYS, in_domain


def key_grid(spark: SparkSession, domain: Domain = config.DEFAULT_DOMAIN) -> DataFrame:
    """Cartesian product of the domain, with each cell's 1-based position in reporting
    order (state list order, then year, then the sex list order).

    Cell ``i`` of ``range(size)`` decodes to its state, year and sex by integer
    division, so the grid is one generated relation: no cross join, nothing built
    on the Python side.
    """
    n_years, n_sexes = len(domain.years), len(domain.sexes)
    i = F.col("id")
    states = F.array(*[F.lit(s) for s in domain.states])
    sexes = F.array(*[F.lit(s) for s in domain.sexes])
    cells = spark.range(0, domain.size, 1, numPartitions=1)
    return cells.select(
        F.element_at(states, (i / (n_years * n_sexes)).cast("int") + 1).alias("state"),
        (F.lit(domain.first_year) + ((i / n_sexes).cast("int") % n_years)).cast("int").alias("year"),
        F.element_at(sexes, (i % n_sexes).cast("int") + 1).alias("sex"),
        (i + 1).cast("int").alias("position"),
    )


def restrict_to_domain(facts: DataFrame, domain: Domain, sexes: bool = True) -> DataFrame:
    """Facts whose keys are grid cells (or, with ``sexes=False``, grid state-years)."""
    return facts.filter(in_domain(domain, sexes=sexes))


def complete_panel(
    grid: DataFrame,
    facts: DataFrame,
    domain: Domain,
    fill: dict[str, object] | None = None,
) -> DataFrame:
    """One row per grid cell with the facts of that cell; facts outside the grid are
    dropped and the ``fill`` columns get their default where a cell has none.

    ``facts`` must hold at most one row per cell; after the domain cut it has at most
    as many rows as the grid, which bounds the broadcast.
    """
    bounded = F.broadcast(restrict_to_domain(facts, domain))
    out = grid.join(bounded, list(KEYS), "left")
    if fill:
        out = out.fillna(fill)
    return out


def order_by_position(panel: DataFrame) -> DataFrame:
    """Sort a bounded panel by its grid position inside one partition."""
    return panel.coalesce(1).sortWithinPartitions("position")


def pivot_members(sums: DataFrame, value: str = "value", members: tuple[str, ...] = config.DEFAULT_SEXES) -> DataFrame:
    """Long to wide: one row per state and year with any sum, one column per member,
    holding the mean of that member's values (null when it has none)."""
    return sums.groupBy("state", "year").pivot("sex", list(members)).agg(F.avg(value))


def unpivot_members(parts: DataFrame, members: tuple[str, ...] = config.DEFAULT_SEXES, value: str = "count") -> DataFrame:
    """Wide to long: each member column becomes one row (state, year, sex, value)."""
    return parts.unpivot(["state", "year"], list(members), "sex", value)


def split_total_detail(sums: DataFrame, value: str = "count") -> DataFrame:
    """Tag ``Both`` rows as ``total`` and Male/Female rows as ``member``; drop other labels."""
    part = (
        F.when(F.col("sex") == config.BOTH, F.lit("total"))
        .when(F.col("sex").isin(config.MALE, config.FEMALE), F.lit("member"))
    )
    return sums.withColumn("part", part).filter(F.col("part").isNotNull()).select(
        "state", "year", "sex", value, "part"
    )


def attach_position(panel: DataFrame, grid: DataFrame) -> DataFrame:
    """Number a bounded panel by its cell's grid position."""
    return panel.join(F.broadcast(grid), list(KEYS), "inner")
