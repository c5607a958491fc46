"""Running sums per (measure, state, year, sex) and the panel kept current from them.

Each micro-batch is summed on its own and merged into the table of sums. Sums are
associative, so any batching gives the same totals, and there is no watermark, so a release
arriving years after its reference date still updates its sum. The panel refresh recomputes
only the panel cells of the state-years a batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from panelcraft import config
from panelcraft.config import Domain
from panelcraft.operators import quality
from panelcraft.operators.clean import KEYS, clean_cube, in_domain, raw_sums, sum_by_keys
from panelcraft.operators.panel import key_grid, order_by_position
from panelcraft.plans import panels
from panelcraft.plans.panels import stacked_rows
from panelcraft.session import cut_lineage
from panelcraft.streaming import batches

SUM_KEYS = ["measure", *KEYS]
SUMS_SCHEMA = StructType(
    [
        StructField("measure", StringType()),
        StructField("state", StringType()),
        StructField("year", IntegerType()),
        StructField("sex", StringType()),
        StructField("value", DoubleType()),
    ]
)


def sums_table(path: str) -> batches.MergedTable:
    """The table of current sums."""
    return batches.MergedTable(path, SUMS_SCHEMA, SUM_KEYS)


def _added(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("value").alias("value"))


def delta_sums(batch: DataFrame, missing: str) -> DataFrame:
    """Sums of one micro-batch of stacked cube rows per measure and key."""
    rows = clean_cube(raw_sums(batch, "raw_value", "measure"), "raw_value", missing, keep=("measure",))
    return sum_by_keys(rows, "value", tuple(SUM_KEYS))


def vital_sums(births: DataFrame, deaths: DataFrame, sums: batches.MergedTable, checkpoint: str) -> None:
    """Keep the births and deaths sums current as count rows arrive (null keys dropped,
    nulls ignored)."""
    rows = stacked_rows({"births": (births, "abs"), "deaths": (deaths, "abs")})

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sums.merge(delta_sums(batch, "drop"), batch_id, _added)

    batches.run_until_caught_up(rows.writeStream.foreachBatch(per_batch), checkpoint)


def _measure(sums: DataFrame, measure: str, name: str) -> DataFrame:
    return sums.filter(F.col("measure") == measure).select(*KEYS, F.col("value").alias(name))


def refresh_cells(
    spark: SparkSession,
    sums: DataFrame,
    state_years: DataFrame,
    domain: Domain = config.DEFAULT_DOMAIN,
) -> DataFrame:
    """Resilient panel rows of the given state-years, from the current sums of
    population, births and deaths (each cell depends only on its own state-year)."""
    touched = sums.join(F.broadcast(state_years), ["state", "year"], "left_semi")
    panel = panels.resilient_from_sums(
        spark,
        _measure(touched, "population", "population"),
        _measure(touched, "births", "count"),
        _measure(touched, "deaths", "count"),
        domain,
    )
    return panel.join(F.broadcast(state_years), ["state", "year"], "left_semi")


PANEL_TYPES = (
    ("state", StringType()),
    ("year", IntegerType()),
    ("sex", StringType()),
    ("population", DoubleType()),
    ("live_births", LongType()),
    ("deaths", LongType()),
    ("births_per_1000", DoubleType()),
    ("deaths_per_1000", DoubleType()),
    ("natural_increase", LongType()),
)
DIAGNOSTICS_TYPES = (
    ("state", StringType()),
    ("year", IntegerType()),
    ("pop_total", DoubleType()),
    ("births_total", LongType()),
    ("deaths_total", LongType()),
    ("rows", LongType()),
)


class RefreshedPanel:
    """The resilient panel of ``domain`` with its sums and diagnostics, as merged tables under ``root``."""

    def __init__(self, root: str, domain: Domain = config.DEFAULT_DOMAIN):
        fields = lambda types: StructType([StructField(*t) for t in types])
        self.domain = domain
        self.sums = sums_table(f"{root}/sums")
        self.cells = batches.MergedTable(f"{root}/panel", fields(PANEL_TYPES), list(KEYS))
        self.totals = batches.MergedTable(f"{root}/diagnostics", fields(DIAGNOSTICS_TYPES), ["state", "year"])

    def refresh(self, population: DataFrame, births: DataFrame, deaths: DataFrame, checkpoint: str) -> None:
        """Keep the tables current as releases arrive.

        Each micro-batch is summed for the domain's state-years. Those it touches (at most the
        domain's size, so broadcast) get their cells and diagnostics computed anew.
        """
        rows = stacked_rows({"population": (population, "population"), "births": (births, "abs"), "deaths": (deaths, "abs")})

        def per_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            delta = cut_lineage(delta_sums(batch, "text").filter(in_domain(self.domain, sexes=False)))
            self.sums.merge(delta, batch_id, _added)
            state_years = delta.select("state", "year").distinct()
            cells = cut_lineage(refresh_cells(spark, self.sums.current(spark), state_years, self.domain))
            self.cells.merge(cells, batch_id, batches.latest_per_key)
            self.totals.merge(quality.merge_diagnostics(cells), batch_id, batches.latest_per_key)

        batches.run_until_caught_up(rows.writeStream.foreachBatch(per_batch), checkpoint)

    def panel(self, spark: SparkSession) -> DataFrame:
        """The current panel; a cell no release has touched yet is empty (zeros, null rates)."""
        out = key_grid(spark, self.domain).join(F.broadcast(self.cells.current(spark)), list(KEYS), "left")
        filled = out.fillna({"population": 0.0, "live_births": 0, "deaths": 0, "natural_increase": 0})
        return order_by_position(filled).select(*panels.PANEL_COLUMNS)

    def diagnostics(self, spark: SparkSession) -> DataFrame:
        """Current diagnostics per state and year of the domain."""
        state_years = key_grid(spark, self.domain).select("state", "year").distinct()
        out = state_years.join(F.broadcast(self.totals.current(spark)), ["state", "year"], "left")
        empty = {"pop_total": 0.0, "births_total": 0, "deaths_total": 0, "rows": len(self.domain.sexes)}
        return out.fillna(empty).select(*self.totals.columns)
