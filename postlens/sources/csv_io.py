"""Gazetteer lookups stored as ``name,abbr`` CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schema import GAZETTEER_SCHEMA


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``name,abbr`` lines; the ``#`` header line is skipped as a comment."""
    return spark.read.schema(GAZETTEER_SCHEMA).option("comment", "#").csv(path)


def clean_lookup(df: DataFrame) -> DataFrame:
    """Drop header rows (name starting with ``#``) and rows without a code."""
    return df.where(~F.coalesce(F.col("name").startswith("#"), F.lit(False))
                    & F.col("abbr").isNotNull() & (F.col("abbr") != ""))
