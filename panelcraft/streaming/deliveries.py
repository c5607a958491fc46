"""Releases grouped into deliveries: rows of a district that come out close after each other.

The streams keep only how many rows of each table came out at which time, one small folder per
micro-batch. Deliveries are read off these counts, so order of arrival does not matter, and a
late row that closes a gap joins two deliveries into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from panelcraft import config
from panelcraft.config import LabelRules
from panelcraft.functions import region_by
from panelcraft.operators.clean import clean_once, in_even_tasks
from panelcraft.plans.federation import without_aliases
from panelcraft.streaming import batches

KINDS = ("population", "birth", "death")
ARRIVALS = StructType().add("state", StringType()).add("district", StringType()).add("released_at", TimestampType())
for _kind in KINDS:
    ARRIVALS = ARRIVALS.add(f"{_kind}_rows", LongType())
GAP_HOURS = 24


def count_arrivals(streams: dict[str, DataFrame], table: str, checkpoint: str) -> None:
    """Count new rows of the streams (one per kind) by state, district and time of release."""
    tagged = [s.select("state", "district", "released_at", F.lit(kind).alias("kind")) for kind, s in streams.items()]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = [F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in KINDS]
        key = ("state", "district", "released_at")
        # Counting where the rows lie would hold most times of release in every task.
        rows = in_even_tasks(batch, batch.count(), *key)
        batches.write_batch(rows.groupBy(*key).agg(*counts), table, batch_id)

    batches.run_until_caught_up(reduce(DataFrame.union, tagged).writeStream.foreachBatch(per_batch), checkpoint)


def deliveries(
    spark: SparkSession, table: str, aliases: DataFrame, gap_hours: int = GAP_HOURS, rules: LabelRules = config.EXACT_RULES
) -> DataFrame:
    """One row per delivery: its district, first and last release, rows per table, and whether
    all three tables came."""
    counts = [f"{kind}_rows" for kind in KINDS]
    add_up = [F.sum(c).alias(c) for c in counts]
    place = ("state", "district")
    arrived = batches.read_batches(spark, table, ARRIVALS)
    named = without_aliases(clean_once(arrived, "state", region_by(rules, "state")), aliases)
    times = in_even_tasks(named, arrived.count(), *place).groupBy(*place, "released_at").agg(*add_up)
    in_time = Window.partitionBy(*place).orderBy("released_at")
    waited = F.unix_micros("released_at") - F.unix_micros(F.lag("released_at").over(in_time))
    starts = F.when(waited < gap_hours * 3_600_000_000, 0).otherwise(1)
    numbered = times.withColumn("_starts", starts).withColumn("_delivery", F.sum("_starts").over(in_time))
    return (
        numbered.groupBy(*place, "_delivery")
        .agg(F.min("released_at").alias("started_at"), F.max("released_at").alias("ended_at"), *add_up)
        .withColumn("complete", F.least(*counts) > 0)
        .drop("_delivery")
    )
