"""Document collections: one folder per named collection in a store folder.

A collection is a directory of documents in a Spark file format (JSON by
default, so documents keep optional nested fields). Writes append to or
replace only that collection's folder.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, FractionalType, IntegralType, LongType, NullType, StringType,
                               StructField, StructType)


def collection_path(store: str, name: str) -> str:
    """Folder of collection ``name`` inside ``store``; names are single path segments."""
    if not name or "/" in name or name.startswith((".", "_")):
        raise ValueError(f"invalid collection name: {name!r}")
    return f"{store.rstrip('/')}/{name}"


def merged_type(one: DataType, other: DataType) -> DataType:
    """A type that holds the values of both: fields of either struct, the wider number, or else text."""
    if isinstance(one, StructType) and isinstance(other, StructType):
        theirs = {f.name: f.dataType for f in other.fields}
        fields = [StructField(f.name, merged_type(f.dataType, theirs.pop(f.name, f.dataType))) for f in one.fields]
        return StructType(fields + [StructField(name, kind) for name, kind in theirs.items()])
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(merged_type(one.elementType, other.elementType))
    if one == other or isinstance(other, NullType):
        return one
    if isinstance(one, NullType):
        return other
    numbers = [LongType, DoubleType]
    sizes = [0 if isinstance(t, IntegralType) else 1 if isinstance(t, FractionalType) else 2 for t in (one, other)]
    return numbers[max(sizes)]() if max(sizes) < 2 else StringType()


def stored_schema(spark: SparkSession, store: str, name: str) -> StructType | None:
    """The schema kept for a collection; null for one that was not written here."""
    try:
        kept = spark.read.schema("value string").text(f"{store.rstrip('/')}/_schemas/{name}").first()
    except AnalysisException:  # no such folder
        return None
    return kept and StructType.fromJson(json.loads(kept["value"]))


def _keep_schema(spark: SparkSession, store: str, name: str, schema: StructType) -> None:
    # A literal, since rows handed over from Python start a Python worker.
    spark.range(1, numPartitions=1).select(F.lit(schema.json()).alias("value")).write.mode("overwrite").text(
        f"{store.rstrip('/')}/_schemas/{name}")


def write_collection(df: DataFrame, store: str, name: str, mode: str = "append",
                     format: str = "json", **options: str) -> None:
    """Append to (``mode='append'``) or replace (``'overwrite'``) a collection.

    The collection's schema is kept beside it and grows with what is appended.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    path, spark = collection_path(store, name), df.sparkSession
    before = stored_schema(spark, store, name)
    # While documents are written, the schema fits the old and the new ones.
    both = merged_type(before or StructType(), df.schema)
    if both != before:
        _keep_schema(spark, store, name, both)
    df.write.mode(mode).format(format).options(**options).save(path)
    if mode == "overwrite" and both != merged_type(StructType(), df.schema):
        _keep_schema(spark, store, name, df.schema)


def read_collection(spark: SparkSession, store: str, name: str, format: str = "json",
                    schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Scan a collection with the given schema, or else the one kept beside it.

    No document is read to plan the scan. Only a collection that something
    else wrote is scanned for the union of its documents' fields.
    """
    schema = schema or stored_schema(spark, store, name)
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(collection_path(store, name))
