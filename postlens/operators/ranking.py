"""Orderings, top-k and paging.

Top-k results keep ``orderBy(...).limit(k)`` together so Spark plans a
per-partition top-k and one small merge, never a full sort. Ranks are then
numbered over the bounded result only. Per-group top-k (one group per
search, say) first takes the top-k of salted sub-groups, so a search matching
a third of the archive is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_bounded(top: DataFrame, order: list[Column], alias: str = "rank", dtype: str = "int") -> DataFrame:
    """Number the rows of an already limited result 1..n under ``order``."""
    return top.withColumn(alias, F.row_number().over(Window.orderBy(*order)).cast(dtype))


def top_k(df: DataFrame, order: list[Column], k: int, alias: str = "rank", dtype: str = "int") -> DataFrame:
    """The first ``k`` rows under a total ``order``, with ranks 1..k."""
    return rank_bounded(df.orderBy(*order).limit(k), order, alias, dtype)


def user_profiles(posts: DataFrame) -> DataFrame:
    """Latest profile of every author: the user struct on their highest post id.

    Ties between rows of that id go to the larger page_id. A grouped
    ``max_by`` aggregates partially on the map side, so an account writing a
    tenth of all posts does not land in one task.
    """
    order = F.struct(F.col("id"), F.col("page_id"))
    return (posts.where(F.col("user.id").isNotNull())
            .groupBy(F.col("user.id").alias("user_id"))
            .agg(F.max_by("user", order).alias("profile")))


def top_users_by_followers(posts: DataFrame, k: int | None = 100) -> DataFrame:
    """Authors by followers of their latest profile, one row per user: ``rank, id, name, followersCount``."""
    users = user_profiles(posts).select(
        F.col("user_id").alias("id"), F.col("profile.name").alias("name"),
        F.col("profile.followersCount").alias("followersCount"))
    order = [F.col("followersCount").desc_nulls_last(), F.col("id").asc()]
    if k is None:
        return users.orderBy(*order)
    return top_k(users, order, k).select("rank", "id", "name", "followersCount")


def top_users_by_followers_legacy(posts: DataFrame, k: int = 100) -> DataFrame:
    """One candidate per posts row, so authors repeat: ``rank, name, id, followersCount``."""
    rows = posts.select(F.col("user.name").alias("name"), F.col("user.id").alias("id"),
                        F.col("user.followersCount").alias("followersCount"),
                        F.col("id").alias("post_id"), "page_id")
    order = [F.col("followersCount").desc_nulls_last(), F.col("post_id").asc(), F.col("page_id").asc()]
    return top_k(rows, order, k).select("rank", "name", "id", "followersCount")


def sort_by_count(counts: DataFrame, key: str, count: str = "count", ascending: bool = True) -> DataFrame:
    """A total order by frequency (rarest first by default), ties by key; adds ``ord``.

    A global sort range-partitions the rows; ``ord`` is a 1-based position
    computed from per-partition counts, so no single task sees every row.
    """
    c = F.col(count).asc() if ascending else F.col(count).desc()
    return with_global_position(counts, [c, F.col(key).asc()], "ord")


def with_global_position(df: DataFrame, order: list[Column], alias: str = "ord") -> DataFrame:
    """Sort globally and add a 1-based position that holds across the whole output.

    The sort range-partitions the rows; the sorted result is checkpointed to
    the shared checkpoint folder so its partitions are fixed, and a row's
    position is its offset inside its partition plus the sizes of all
    earlier partitions (a table with one row per partition).
    """
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = (sorted_df.withColumn("__part", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first"))
    offsets = sizes.select("__part", "__first",
                           (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    out = tagged.join(F.broadcast(offsets), "__part")
    return (out.withColumn(alias, F.col("__offset") + (F.col("__mono") - F.col("__first")) + 1)
            .drop("__part", "__mono", "__offset", "__first"))


def newest_distinct(ids: DataFrame, size: int, column: str = "id", growth: int = 4) -> DataFrame:
    """The ``size`` largest distinct values of ``column``, without de-duplicating the whole table.

    Takes the largest ``m`` rows (a per-partition top-m and one bounded
    merge), de-duplicates only those, and grows ``m`` while repeats leave
    fewer than ``size`` distinct values and rows remain. The answer is exact:
    every value above the smallest of the ``m`` rows is among them.
    """
    order = F.col(column).desc()
    m = max(2 * size, size + 1)
    while True:
        top = ids.select(column).where(F.col(column).isNotNull()).orderBy(order).limit(m)
        stats = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(column).alias("distinct")).first()
        if stats["distinct"] >= size or stats["rows"] < m:
            return top.distinct().orderBy(order).limit(size)
        m *= growth


def keyset_page(posts: DataFrame, max_id: int = -1, size: int = 100) -> DataFrame:
    """The newest ``size`` distinct ids at or below ``max_id`` (-1: unbounded), ranked 1..size.

    The cursor bound is a plain predicate, so it reaches the Parquet scan.
    """
    ids = posts.select("id")
    if max_id != -1:
        ids = ids.where(F.col("id") <= max_id)
    return rank_bounded(newest_distinct(ids, size), [F.col("id").desc()], "rank", "bigint")


def take_quota(posts: DataFrame, amount: int = 1000, page_size: int = 100, max_id: int = -1) -> DataFrame:
    """The newest ``amount`` distinct ids, exactly, numbered into pages of ``page_size``."""
    ranked = keyset_page(posts, max_id, amount)
    return ranked.withColumn("page", F.floor((F.col("rank") - 1) / page_size).cast("bigint") + 1)


def top_k_per_group(df: DataFrame, group: str, order: list[Column], limit: Column | int,
                    max_limit: int, salt_on: list[str], salt_buckets: int = 64,
                    alias: str = "rank") -> DataFrame:
    """Per ``group``, the first ``limit`` rows under ``order`` with ranks 1..limit.

    Two rounds keep hot groups parallel: first the top ``limit`` of each
    (group, salt) sub-group, the salt hashing ``salt_on``; then the exact top
    of the survivors, at most ``limit * salt_buckets`` rows per group.
    ``limit`` may differ per group but never exceeds ``max_limit``, a constant
    by which Spark cuts groups before the shuffle.
    """
    limit_col = F.lit(limit) if isinstance(limit, int) else limit
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]), F.lit(salt_buckets))
    first = (df.withColumn("__salt", salt)
             .withColumn("__r1", F.row_number().over(Window.partitionBy(group, "__salt").orderBy(*order)))
             .where((F.col("__r1") <= max_limit) & (F.col("__r1") <= limit_col)).drop("__r1", "__salt"))
    second = first.withColumn(alias, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("bigint"))
    return second.where(F.col(alias) <= limit_col)


def sort_by_key(counts: DataFrame, key: str, ascending: bool = True, partitions: int | None = None) -> DataFrame:
    """Order rows by ``key``.

    Without ``partitions`` this is a global sort. With it, the rows are
    range-partitioned into that many partitions and sorted inside each, so
    reading the partitions in order gives the global order while each
    writer task handles one key range.
    """
    order = F.col(key).asc() if ascending else F.col(key).desc()
    if partitions is None:
        return counts.orderBy(order)
    return counts.repartitionByRange(partitions, order).sortWithinPartitions(order)
