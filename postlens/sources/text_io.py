"""Text sources and sinks: raw dump lines and ``(token,count)`` part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def write_counts_text(counts: DataFrame, path: str, key: str = "word", count: str = "count") -> None:
    """Replace the target folder (only it) with part files of ``(key,count)`` lines."""
    lines = counts.select(F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_counts_text(spark: SparkSession, path: str, key: str = "word", count: str = "count") -> DataFrame:
    """Read ``(key,count)`` lines back; keys may hold commas, so split on the last one."""
    pattern = r"(?s)\A\((.*),(-?[0-9]+)\)\z"
    # Other line-break characters may be part of a key.
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias(count),
    )
