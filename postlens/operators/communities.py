"""Circles of authors who mostly retweet each other.

Groups are judged by modularity: the share of link weight inside groups, less
the share expected if authors kept their weight but linked at random.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.graph import both_ways, connected_components
from postlens.operators.network import author_links
from postlens.session import checkpointed, scratch_path

GAIN = 1e-3  # a round that adds less modularity counts as settled


def retweet_communities(current: DataFrame) -> DataFrame:
    """``user_id, account, community, size`` of every author who shares a retweet with another.

    A community is named after its smallest member; ``account`` is the screen
    name on the author's highest post id.
    """
    posts = checkpointed(current.where("user.id is not null").select(
        "id", F.col("user.id").alias("user_id"), F.col("user.screenName").alias("account"),
        F.col("retweetedStatus.id").alias("original")))
    groups = checkpointed(communities(both_ways(author_links(posts, "original"))))
    sizes = groups.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    names = posts.groupBy("user_id").agg(F.max_by("account", "id").alias("account"))
    return groups.join(names, "user_id").join(sizes, "community").select("user_id", "account", "community", "size")


def communities(links: DataFrame) -> DataFrame:
    """``user_id, community``: connected groups of high modularity, each named after its smallest member.

    ``links`` has ``src, dst, w`` both ways. Nodes move to the neighbouring group
    that gains most, then whole groups move as single nodes until no level gains;
    single nodes then get another chance, starting from the groups found. Every
    round reads one row per link and per node, whatever the sizes of the groups.
    """
    mover = _Mover(links)
    links, found = mover.links, -1.0
    nodes = mover.written(links.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("degree")).select(
        "node", F.col("node").alias("community"), "degree", F.lit(0).cast("long").alias("within")), "nodes")
    if mover.weight is None:
        return nodes.select(F.col("node").alias("user_id"), "community")
    while True:
        level, (settled, score) = links, mover.settle(links, nodes)
        members = mover.written(settled.select("node", "community"), "members")
        while True:
            level, merged = mover.merged(level, settled)
            settled, raised = mover.settle(level, merged)
            members = mover.written(members.join(
                settled.select(F.col("node").alias("community"), F.col("community").alias("into")), "community").select(
                "node", F.col("into").alias("community")), "members")
            if raised < score + GAIN:
                break
            score = raised
        if raised < found + 4 * GAIN:
            break
        found = raised
        nodes = mover.written(nodes.drop("community").join(members, "node"), "nodes")
    ends = links.join(members.toDF("src", "one"), "src").join(members.toDF("dst", "other"), "dst")
    return connected_components(members, ends.where("one = other").select("src", "dst")).toDF("user_id", "community")


class _Mover:
    """Moves nodes between groups, half of them in each round so that neighbours don't swap places for ever.

    Each round's nodes are written to a working folder and read back: plans stay
    short, and lost executors cost no earlier round. A table's folder is used
    again two writes later, when nothing reads it any more. Joins with these
    tables are merge joins: a broadcast in each of many rounds would send the
    nodes through the driver again and again.
    """

    def __init__(self, links: DataFrame):
        self.spark = links.sparkSession
        self.folder = scratch_path(self.spark, "communities")
        self.writes: Counter[str] = Counter()
        self.links = self.written(links.select("src", "dst", "w"), "links")
        self.weight = self.links.agg(F.sum("w")).first()[0]

    def written(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{self.writes[name] % 2}"
        self.writes[name] += 1
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).hint("merge")

    def merged(self, links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The links between groups, and the groups as nodes that hold the weight ``within`` them."""
        into = nodes.select("node", "community")
        between = self.written(links.join(into.toDF("src", "one"), "src").join(into.toDF("dst", "other"), "dst").groupBy(
            F.col("one").alias("src"), F.col("other").alias("dst")).agg(F.sum("w").alias("w")), "between")
        inner = between.where("src = dst").select(F.col("src").alias("node"), "w")
        groups = nodes.groupBy(F.col("community").alias("node")).agg(
            F.sum("degree").alias("degree"), F.sum("within").alias("held"))
        return between.where("src <> dst"), self.written(groups.join(inner, "node", "left").select(
            "node", F.col("node").alias("community"), "degree",
            (F.col("held") + F.coalesce("w", F.lit(0))).alias("within")), "groups")

    def settle(self, links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, float]:
        """``nodes`` after rounds of moves until two in a row gain little, and their modularity."""
        best, slow = None, 0
        while True:
            moved = self.written(self._moved(links, nodes), "round")
            # A round learns the links inside the groups it starts from, so it scores those.
            score = moved.agg(F.sum(F.col("inside") - F.col("degree") * F.col("total") / self.weight)).first()[0] / self.weight
            slow = slow + 1 if best is not None and score < best + GAIN else 0
            best = score if best is None else max(best, score)
            if slow == 2:
                return nodes, score
            nodes = moved.select("node", "community", "degree", "within")

    def _moved(self, links: DataFrame, nodes: DataFrame) -> DataFrame:
        own = nodes.withColumnRenamed("community", "own")
        totals = nodes.groupBy("community").agg(F.sum("degree").alias("total"))
        near = links.join(nodes.select(F.col("node").alias("dst"), "community"), "dst").select(
            F.col("src").alias("node"), "community", "w").unionByName(
            nodes.select("node", "community", F.lit(0).cast("long").alias("w")))
        stays = F.col("community") == F.col("own")
        turn = F.pmod(F.xxhash64("node", F.lit(self.writes["round"])), F.lit(2)) == 0
        gain = F.col("w") - F.col("degree") * (F.col("total") - F.when(stays, F.col("degree")).otherwise(0)) / self.weight
        return near.groupBy("node", "community").agg(F.sum("w").alias("w")).join(own, "node").where(turn | stays).join(
            totals, "community").groupBy("node", "degree", "within").agg(
            F.max_by("community", F.struct(gain, stays, -F.col("community"))).alias("community"),
            F.max(F.when(stays, F.col("w") + F.col("within"))).alias("inside"),
            F.max(F.when(stays, F.col("total"))).alias("total"))
