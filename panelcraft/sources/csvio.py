"""Headed CSV outputs, with or without a byte-order mark, and reading them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

BOM = "\ufeff"

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# For rows built as one text: the writer adds neither separators nor quotes.
_LINE_OPTIONS = {**_WRITE_OPTIONS, "sep": "\x01", "quote": ""}
# For rows whose texts hold line ends, which only the writer's own quotes can keep.
_FIELD_OPTIONS = {**_WRITE_OPTIONS, "escape": '"'}
_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # Quoted text may hold line ends, so each part file is read by one task.
    "multiLine": "true",
    "lineSep": "\n",
}


def csv_line(df: DataFrame) -> Column:
    """Each row as one CSV line. Text keeps its padding; null and empty text are both an empty
    field; fields with commas, quotes, line ends or outer spaces are quoted, quotes doubled."""

    def field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(value.rlike(r'[",\r\n]|^\s|\s$'), quoted).otherwise(value), F.lit(""))

    return F.concat_ws(",", *map(field, df.columns))


def write_csv(df: DataFrame, path: str, bom: bool = False, single_file: bool = False) -> None:
    """Overwrite ``path`` with headed UTF-8 CSV part files.

    With ``bom`` every part file starts with the byte-order mark, which BI and
    spreadsheet tools use to detect UTF-8: the mark is put in front of the first
    header name, and every part file repeats the header. ``single_file`` is for
    outputs of bounded size, such as a panel over a fixed key domain. Rows whose texts hold
    line ends follow in files of their own.
    """
    mark = BOM if bom else ""
    texts = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, StringType)]
    broken = F.exists(F.array(F.lit(""), *texts), lambda text: text.rlike(r"[\r\n]"))
    broken = F.coalesce(broken, F.lit(False))
    found = Observation()
    out = df.coalesce(1) if single_file else df
    lines = out.observe(found, F.count_if(broken).alias("broken")).where(~broken)
    lines.select(csv_line(df).alias(mark + ",".join(df.columns))).write.mode("overwrite").options(**_LINE_OPTIONS).csv(path)
    if found.get["broken"]:
        fields = out.where(broken).withColumnRenamed(df.columns[0], mark + df.columns[0])
        fields.write.mode("append").options(**_FIELD_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with the given types; an empty field is null.

    The header line of every file is skipped, so a byte-order mark in front of it
    does not reach the data.
    """
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def write_and_read_back(df: DataFrame, path: str, bom: bool = False, single_file: bool = False) -> DataFrame:
    """Write ``df`` and return what reads back, with ``df``'s schema (lineage ends at the files)."""
    write_csv(df, path, bom=bom, single_file=single_file)
    return read_csv(df.sparkSession, path, df.schema)
