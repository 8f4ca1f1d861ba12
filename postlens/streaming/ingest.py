"""Pick up landed pages, keep the rows their search asked for, and grow the archive.

Each landed row belongs to a page of the collector's ledger and the page to
a configured search. A row is kept when it satisfies that search: its terms,
its optional language and its optional date bounds. Kept rows get their
event time and day and are appended to a day-partitioned Parquet archive.

Every micro-batch reads the ledger anew. Rows whose page isn't listed yet wait
and are tried again with each later batch until it is. What the archive holds already is
not written again, however late a page lands once more, which also makes a
restart neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import word_tokens
from postlens.functions.time import parse_created_at
from postlens.operators.archive import has_terms, search_conditions, within_bounds

ARCHIVE_SCHEMA = "id long, page_id long, search_id long, ts timestamp, text string, lang string, user_id long, day date"


def wanted_rows(posts: DataFrame, pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Rows that satisfy their page's search, once per (id, page_id), with the archive's columns."""
    asked = pages.select("page_id", "search_id").join(search_conditions(searches), "search_id")
    rows = posts.where("text is not null").join(asked, "page_id").withColumn(
        "ts", parse_created_at(F.col("createdAt"))).withColumn("day", F.to_date("ts"))
    search = F.col("search")
    keep = has_terms(search, word_tokens(F.col("text"))) & within_bounds(search, F.col("day"), F.col("lang"))
    return rows.where(keep).select("id", "page_id", "search_id", "ts", "text", "lang",
                                   F.col("user.id").alias("user_id"), "day").dropDuplicates(["id", "page_id"])


def waiting_folder(archive: str, batch_id: int) -> str:
    """Where the rows lie that still wait after a batch; two folders take turns."""
    return f"{archive}-waiting/{'even' if batch_id % 2 == 0 else 'odd'}"


def start_ingest(stream: DataFrame, read_pages: Callable[[], DataFrame], searches: DataFrame, archive: str,
                 checkpoint: str):
    """Append kept rows to ``archive`` partitioned by ``day``.

    ``read_pages`` returns the fetch ledger as it is at that moment. Waiting
    rows and the number of rows each batch kept lie beside the archive, in
    ``<archive>-waiting`` and ``<archive>-kept``. Each batch reads what the one
    before left waiting and writes what still waits after it, so a row leaves
    once its page is listed, and a batch that is run again finds the same rows.
    """
    spark = stream.sparkSession
    # Only what the archive needs is parsed, kept in memory and left waiting.
    stream = stream.select("id", "page_id", "createdAt", "text", "lang", F.struct("user.id").alias("user"))
    # Empty writes create the folders on any file system.
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.mode("append").partitionBy("day").parquet(archive)
    for batch_id in (0, 1):
        spark.createDataFrame([], stream.schema).write.mode("append").parquet(waiting_folder(archive, batch_id))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        pages = read_pages()
        waiting = session.read.schema(stream.schema).parquet(waiting_folder(archive, batch_id - 1))
        rows = batch.unionByName(waiting).persist()
        kept = wanted_rows(rows, pages, searches).persist()
        days = [r["day"] for r in kept.select("day").distinct().collect()]
        # Copies of a row have its day, so only these days' folders are read.
        same_day = F.col("day").isin([d for d in days if d is not None]) | F.col("day").isNull()
        known = session.read.schema(ARCHIVE_SCHEMA).parquet(archive).where(same_day).select("id", "page_id")
        new = kept.join(known, ["id", "page_id"], "left_anti").select(*kept.columns).persist()
        count = new.count()
        new.write.mode("append").partitionBy("day").parquet(archive)
        session.createDataFrame([(batch_id, count)], "batch_id long, rows_kept long").write.mode("append").parquet(
            f"{archive}-kept")
        unlisted = rows.join(pages.select("page_id"), "page_id", "left_anti").select(*stream.columns)
        unlisted.dropDuplicates(["id", "page_id"]).write.mode("overwrite").parquet(waiting_folder(archive, batch_id))
        for df in (new, kept, rows):
            df.unpersist()

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch).start()


def rows_kept_per_batch(spark, archive: str) -> dict[int, int]:
    """``batch_id -> rows kept`` over all runs of the ingest into ``archive``."""
    rows = spark.read.parquet(f"{archive}-kept").groupBy("batch_id").agg(F.sum("rows_kept").alias("n")).collect()
    return {r["batch_id"]: r["n"] for r in rows}
