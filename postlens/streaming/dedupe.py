"""Emit each post once from the landing stream.

Lateness and the first row of an id follow the landed files, so a micro-batch
can take as many files as it likes and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.streaming.lateness import timely_rows, with_landing_place


def state_folder(out: str, batch_id: int) -> str:
    """Where the ids lie that a batch leaves to the next one; two folders take turns."""
    return f"{out}-seen/{'even' if batch_id % 2 == 0 else 'odd'}"


def start_dedupe(stream: DataFrame, out: str, checkpoint: str, delay: str = "3 days",
                 columns: tuple[str, ...] = ("id", "ts", "page_id", "retweetCount", "favoriteCount")):
    """Write the first row of each post id to Parquet at ``out``, in a folder per micro-batch.

    Late rows are dropped. An id is remembered with its latest event time until
    the watermark is more than ``delay`` past it; copies with the same time are
    late by then. A batch that is run again finds the same ids and replaces its
    own folder, so a restart emits no id twice.
    """
    seen_schema = "id long, ts timestamp"
    spark = stream.sparkSession
    for batch_id in (0, 1):  # empty writes create the folders on any file system
        spark.createDataFrame([], seen_schema).write.mode("append").parquet(state_folder(out, batch_id))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("place", F.monotonically_increasing_id()).persist()
        seen = batch.sparkSession.read.schema(seen_schema).parquet(state_folder(out, batch_id - 1))
        latest = seen.agg(F.unix_micros(F.max("ts"))).first()[0]
        firsts = timely_rows(rows, latest, delay).groupBy("id").agg(
            F.min_by(F.struct(*columns), F.struct("file", "block", "place")).alias("first"), F.max("ts").alias("ts")).persist()
        new = firsts.join(seen.select(F.col("id").alias("known")), F.col("id").eqNullSafe(F.col("known")), "left_anti")
        new.select("first.*").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        ids = seen.unionByName(firsts.select("id", "ts")).groupBy("id").agg(F.max("ts").alias("ts"))
        newest = F.greatest(F.lit(latest), F.lit(firsts.agg(F.unix_micros(F.max("ts"))).first()[0])).cast("long")
        ids.where(F.col("ts") >= F.timestamp_micros(newest) - F.expr(f"interval {delay}") * 2).write.mode(
            "overwrite").parquet(state_folder(out, batch_id))
        for df in (firsts, rows):
            df.unpersist()

    needed = dict.fromkeys(("id", "ts", *columns, "file", "block"))
    return (with_landing_place(stream).select(*needed).writeStream
            .option("checkpointLocation", checkpoint).foreachBatch(write_batch).start())
