"""Raw source tables, read as Parquet with only the columns a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POPULATION = "population_estimates"
BIRTHS = "birth_counts"
DEATHS = "death_counts"
ENROLMENT = "primary_enrolment"
LANDING = "landing_files"
ALIASES = "region_aliases"
REGIONAL = "regional_population"
UNITS = "population_units"

SOURCE_TABLES = (POPULATION, BIRTHS, DEATHS, ENROLMENT, LANDING)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table; selecting ``columns`` lets the scan read only those."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


class Sources:
    """The raw tables of one delivery folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, *columns)

    def population(self, *columns: str) -> DataFrame:
        return self.table(POPULATION, *columns)

    def births(self, *columns: str) -> DataFrame:
        return self.table(BIRTHS, *columns)

    def deaths(self, *columns: str) -> DataFrame:
        return self.table(DEATHS, *columns)

    def enrolment(self, *columns: str) -> DataFrame:
        return self.table(ENROLMENT, *columns)

    def landing(self, *columns: str) -> DataFrame:
        return self.table(LANDING, *columns)

    def aliases(self) -> DataFrame:
        return self.table(ALIASES, "alias", "state")
