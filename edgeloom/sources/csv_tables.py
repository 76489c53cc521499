"""Header CSV files registered as SQL views."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_name_for(path: str) -> str:
    """View name of a CSV file: its file name up to the first dot."""
    base = posixpath.basename(path.rstrip("/"))
    return base.split(".", 1)[0]


def one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the CSV files at ``path`` surely is one whole record.

    So it is when no line leaves a quoted field open. Odd lines (stray quotes or
    carriage returns, blanks only) count as unsure. The lines are checked in parallel.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    returned = F.col("value").endswith("\r")
    line = F.regexp_replace("value", r"\r\z", "")
    single = F.replace(line, F.lit('""'), F.lit(""))  # quotes inside a quoted field are doubled
    rest = F.regexp_replace(single, '(?<=^|,)"[^"]*+"(?=,|$)', "")
    odd = rest.contains('"') | line.contains("\r") | ((line != "") & ~line.rlike(r"[^\x00-\x20]"))
    found = lines.agg(F.max(odd).alias("odd"), F.min(returned).alias("least"), F.max(returned).alias("most")).first()
    return not found["odd"] and found["least"] == found["most"]


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one header CSV with every column as a string (no inference).

    Quoted fields may hold separators, quotes and line breaks; leading and
    trailing blanks inside values are kept. Only a file with line breaks inside fields
    has to be read by one task; Spark divides any other.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", str(not one_record_per_line(spark, path)).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_tables(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """Register each CSV file as a temp view named by ``table_name_for``.

    Returns the registered DataFrames by view name.
    """
    tables = {}
    for path in paths:
        name = table_name_for(path)
        df = read_csv_table(spark, path)
        df.createOrReplaceTempView(name)
        tables[name] = df
    return tables
