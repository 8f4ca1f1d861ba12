"""Lateness of landed posts, judged file by file.

A landed file is what one fetch run brought. Its watermark is the largest event
time of all files that landed before it, minus the delay; rows below that are
late. So it makes no difference how many files share a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.streaming.source import with_event_time


def with_landing_place(stream: DataFrame) -> DataFrame:
    """Add the event time ``ts``, the ``file`` of each row, which sorts as files landed, and the ``block`` of the file."""
    return with_event_time(stream.select(
        "*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block")))


def timely_rows(rows: DataFrame, latest: int | None, delay: str) -> DataFrame:
    """``rows`` without the late ones; ``latest`` is the largest event time of earlier batches in microseconds."""
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("newest").over(earlier), F.timestamp_micros(F.lit(latest).cast("long")))
    files = rows.groupBy("file").agg(F.max("ts").alias("newest")).select(
        "file", (newest - F.expr(f"interval {delay}")).alias("watermark"))
    return rows.join(F.broadcast(files), "file").where("watermark is null or ts >= watermark").drop("watermark")
