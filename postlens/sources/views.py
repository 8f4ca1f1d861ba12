"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def register_files_view(spark: SparkSession, name: str, path: str, format: str = "json",
                        **options: str) -> DataFrame:
    """Declare a temporary view over files with ``CREATE TEMPORARY VIEW ... USING``."""
    opts = ", ".join([f"path '{path}'"] + [f"{k} '{v}'" for k, v in options.items()])
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING {format} OPTIONS ({opts})")
    return spark.table(name)
