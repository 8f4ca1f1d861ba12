"""JSON sources and sinks: landed post pages, JSON columns, JSON rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from postlens.schema import POST_SCHEMA


def read_posts_json(spark: SparkSession, path: str, schema: StructType | None = POST_SCHEMA) -> DataFrame:
    """Scan landed JSON Lines posts.

    With the fixed post schema (the default) absent fields and empty batches
    keep their declared types, ids stay exact 64-bit integers, and a line
    that is not one JSON object, a blank one too, becomes a row of nulls.
    ``schema=None`` infers a schema instead, for exploration only.
    """
    if schema is None:
        return spark.read.json(path)
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(strict_json("value", schema).alias("post")).select("post.*")


def strict_json(column: str, schema: StructType) -> Column:
    """The JSON object in a string column, or null for anything but exactly one object.

    The parser ignores what follows a value. So the text is read inside an array
    and inside an object, whose ends it does look for: text that closes one of
    them early leaves the other open.
    """
    text = F.col(column)
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema))
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v struct<>")
    return F.when((F.size(one) == 1) & held["v"].isNotNull() & text.rlike(r"^\s*\{"), F.get(one, F.lit(0)))


def parse_json_column(df: DataFrame, column: str, schema: StructType = POST_SCHEMA,
                      alias: str = "post") -> DataFrame:
    """Add ``alias``: the JSON text of ``column`` parsed with ``schema``.

    Null or malformed text gives a null struct, so one bad record never fails
    the job and its row stays visible.
    """
    return df.withColumn(alias, strict_json(column, schema))


def to_json_rows(df: DataFrame, alias: str = "json") -> DataFrame:
    """One JSON object string per row, fields in column order, null fields omitted."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(alias))


def write_json_text(json_rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Save a single-column DataFrame of JSON strings as text part files."""
    json_rows.write.mode(mode).text(path)


def export_json_rows(df: DataFrame, path: str | None = None) -> DataFrame:
    """Render each row as one JSON string (column ``json``), and save them as text when ``path`` is given."""
    rows = to_json_rows(df)
    if path is not None:
        write_json_text(rows, path)
    return rows


def append_posts_json(posts: DataFrame, path: str, rows_per_file: int = 1000) -> None:
    """Append posts as JSON Lines in files of at most ``rows_per_file`` rows."""
    (posts.write.mode("append").option("maxRecordsPerFile", rows_per_file)
     .option("ignoreNullFields", "true").json(path))


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one top-level JSON array: one row per element."""
    return spark.read.option("multiLine", "true").option("allowComments", "true").json(path)


