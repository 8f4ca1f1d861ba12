"""Set operations on posts: union by value and merging of collection runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlens.functions.text import space_tokens
from postlens.operators.posts import exclude_retweets, latest_per_key
from postlens.session import checkpointed
from postlens.sources.partitioned import read_partitioned, replace_partitions


def union_distinct_posts(*selections: DataFrame) -> DataFrame:
    """Set union of selections with equal columns; rows compare by value, arrays included."""
    return reduce(lambda a, b: a.unionByName(b), selections).distinct()


def posts_with_token_containing(posts: DataFrame, needle: str) -> DataFrame:
    """Posts with a lower-cased space token containing ``needle``."""
    return posts.where(F.exists(space_tokens(F.col("text")), lambda t: t.contains(needle.lower())))


def skeptic_or_denial_posts(posts: DataFrame, needles: tuple[str, ...] = ("#climateskeptic", "#climatedenial")
                            ) -> DataFrame:
    """Non-retweets mentioning any needle, as the set of ``id, text, tags`` values."""
    originals = exclude_retweets(posts).select(
        "id", "text", F.col("hashtagEntities.text").alias("tags"))
    return union_distinct_posts(*[posts_with_token_containing(originals, n) for n in needles])


def merge_archives(*runs: DataFrame, key: str = "id") -> DataFrame:
    """One current row per ``key`` from several collection runs; the latest fetch wins.

    Runs must carry ``fetched_at`` and ``page_id`` (ties go to the larger
    page_id); columns missing from a run become null. Merging the result with
    itself again returns the same rows.
    """
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), runs)
    return latest_per_key(combined, [key], [F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc()])


# Stored posts lie in folders by id range. Ids grow with time, at 2**22 a millisecond, so
# a range holds about a week and a run touches the newest few.
IDS_PER_RANGE = 7 * 86_400_000 << 22


def _with_range(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("id_range", LongType())])


def stored_posts(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The stored current table, one row per id; a filter on ``id_range`` reads only those folders."""
    return read_partitioned(spark, store, _with_range(schema), "id_range")


def upsert_run(run: DataFrame, store: str) -> None:
    """Apply a newly landed run (with ``fetched_at``) to the stored current table as an upsert by ``id``.

    The table is plain Parquet in folders by id range. Only ranges that the run
    touches are read and replaced, so storage doesn't grow with repeated runs,
    and runs may be applied late, again or in any order.
    """
    stored = stored_posts(run.sparkSession, store, run.schema)
    run = run.withColumn("id_range", F.floor(F.col("id") / F.lit(IDS_PER_RANGE)))
    touched = stored.join(run.select("id_range").distinct(), "id_range", "left_semi")
    merged = checkpointed(merge_archives(touched, run))
    # A range's rows may be most of the table: they are cut by id, not sent to one task.
    replace_partitions(merged.repartitionByRange("id_range", "id"), store, "id_range")
