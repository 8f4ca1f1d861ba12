"""Posts recovered from a text dump of printed records, one of which may span several lines.

A record starts at a line that begins with ``StatusJSONImpl{`` and ends at the
first line that ends with ``}}``. A line's place follows from the nearest such
lines before and after it. They are found inside blocks of line numbers, and
across blocks through a table with one row per block, so no task sees the
whole dump, and a record without an end is never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpointed

RECORD_START, RECORD_END = "StatusJSONImpl{", "}}"
TEXT_START, TEXT_END = "text='", "', isTruncated="
BLOCK_LINES = 1_000_000


def dump_lines_by_record(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``line_no, value, record, whole``: the line where each line's record starts, and whether that record ends.

    ``record`` is null for lines outside records. A record is cut off when
    another one starts, or the dump ends, before its last line.
    """
    marked = lines.select("line_no", "value", F.col("value").startswith(RECORD_START).alias("starts"),
                          F.col("value").endswith(RECORD_END).alias("ends"),
                          F.floor(F.col("line_no") / block_lines).alias("block"))
    mark = F.when(F.col("starts") | F.col("ends"), F.struct("line_no", "starts", "ends"))
    edges = marked.groupBy("block").agg(F.min(mark).alias("first"), F.max(mark).alias("last"))

    def nearest(value: Column, window: Window) -> Column:
        return F.last(value, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    around = edges.select("block", nearest(F.col("last"), Window.orderBy("block")).alias("earlier"),
                          nearest(F.col("first"), Window.orderBy(F.desc("block"))).alias("later"))
    block = Window.partitionBy("block")
    placed = marked.join(around, "block").select(
        "line_no", "value", "starts", "ends",
        F.coalesce(nearest(mark, block.orderBy("line_no")), "earlier").alias("before"),
        F.coalesce(nearest(mark, block.orderBy(F.desc("line_no"))), "later").alias("after"))
    return placed.select(
        "line_no", "value",
        F.when(F.col("starts"), F.col("line_no")).when(F.expr("before.starts and not before.ends"),
                                                       F.col("before.line_no")).alias("record"),
        (F.col("ends") | F.expr("coalesce(after.ends and not after.starts, false)")).alias("whole"))


def _number(text: Column, name: str, of: str = "") -> Column:
    """The first value of a printed field, after the pattern ``of``; null unless it is a whole 64-bit number."""
    value = F.regexp_extract(text, rf"{of}(?:^|[{{ ]){name}=([^,}}]*)", 1)
    return F.when(value.rlike("^[+-]?[0-9]+$"), value.try_cast("bigint"))


def dump_records(lines: DataFrame) -> DataFrame:
    """``record`` and the fields of each whole record; ``complete`` tells whether it has all of them."""
    in_order = F.sort_array(F.collect_list(F.struct("line_no", "value")))
    records = lines.where(F.col("record").isNotNull() & F.col("whole")).groupBy("record").agg(
        F.array_join(F.transform(in_order, lambda line: line["value"]), "\n").alias("printed"))
    head = F.substring_index("printed", TEXT_START, 1)
    rest = F.expr(f"substring(printed, length(substring_index(printed, \"{TEXT_START}\", 1)) + {len(TEXT_START) + 1})")
    parts = records.select("record", head.alias("head"), rest.alias("rest")).select(
        "record", "head", "rest", F.substring_index("rest", TEXT_END, -1).alias("tail"))
    text = F.expr(f"left(rest, length(rest) - length(tail) - {len(TEXT_END)})")
    fields = parts.select(
        "record", _number(F.col("head"), "id").alias("id"),
        F.try_to_timestamp(F.regexp_extract("head", "createdAt=([^,}]*)", 1), F.lit("MMM dd yyyy")).cast("date").alias("day"),
        F.when(F.col("rest").contains(TEXT_END), text).alias("text"),
        _number(F.col("tail"), "id", of=r"UserJSONImpl(?=\{)[^}]*?").alias("user_id"),
        _number(F.col("tail"), "favoriteCount").alias("favoriteCount"),
        _number(F.col("tail"), "retweetCount").alias("retweetCount"), F.col("head").contains("createdAt=").alias("dated"))
    complete = F.col("dated")
    for name in ("id", "text", "user_id", "favoriteCount", "retweetCount"):
        complete = complete & F.col(name).isNotNull()
    return fields.withColumn("complete", complete).drop("dated")


def recovered_posts(records: DataFrame) -> DataFrame:
    """One row per post id, from its complete record that starts last; ``copies`` counts its complete records."""
    fields = ("day", "text", "user_id", "favoriteCount", "retweetCount")
    posts = records.where("complete").groupBy("id").agg(
        F.max_by(F.struct(*fields), "record").alias("post"), F.count(F.lit(1)).alias("copies"))
    return posts.select("id", "post.*", "copies")


def set_aside_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """``line_no, value, reason`` of the lines that gave no post: cut off, lacking fields or outside records."""
    reason = F.when(F.col("record").isNull(), "outside records").otherwise("record cut off")
    lacking = lines.where("whole").join(records.where("not complete").select("record"), "record", "left_semi")
    return lines.where("record is null or not whole").select("line_no", "value", reason.alias("reason")).unionByName(
        lacking.select("line_no", "value", F.lit("record lacks fields").alias("reason")))


def recover_dump_posts(lines: DataFrame, set_aside: str) -> DataFrame:
    """The posts of a dump (``line_no, value``); lines that gave none are written to the folder ``set_aside``."""
    placed = checkpointed(dump_lines_by_record(lines))
    records = checkpointed(dump_records(placed))
    set_aside_lines(placed, records).write.parquet(set_aside)
    return recovered_posts(records)
