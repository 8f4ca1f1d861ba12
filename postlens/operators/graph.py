"""The hashtag co-occurrence graph: adjacency, edges, components and rank.

Pairs are formed inside each post from its own distinct tags (a handful per
post) and counted with map-side partial aggregation, so a hot tag never
gathers its posts in one task. Iterative algorithms keep the graph as node
and edge DataFrames and cut lineage with reliable checkpoints in the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.posts import post_tags
from postlens.session import checkpointed


def tagged_posts(posts: DataFrame) -> DataFrame:
    """``tags``: the distinct upper-cased entity texts of each post with any."""
    return posts.select(post_tags(posts).alias("tags")).where(F.size("tags") > 0)


def pair_counts(tagged: DataFrame) -> DataFrame:
    """``a, b, w`` for every pair of tags ``a <= b`` sharing posts, self-pairs included.

    A self-pair's count is the tag's number of posts, so one aggregation gives
    both the node sizes (``a = b``) and the weighted edges (``a < b``).
    """
    pairs = F.flatten(F.transform("tags", lambda a: F.transform(
        F.filter("tags", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return tagged.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))


def both_ways(counts: DataFrame) -> DataFrame:
    """``src, dst, w``: each counted pair of different tags in both directions."""
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                   F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    return counts.where(F.col("a") != F.col("b")).select(F.inline(ends), "w")


def tag_sizes(counts: DataFrame) -> DataFrame:
    """``name, size``: posts per tag."""
    return counts.where(F.col("a") == F.col("b")).select(F.col("a").alias("name"), F.col("w").alias("size"))


def hashtag_cooccurrence(posts: DataFrame, min_count: int = 1) -> DataFrame:
    """``name, size, imports``: posts per tag and the sorted tags sharing at least ``min_count`` posts.

    The relation is symmetric with no self-loops; a tag with no partner has
    an empty list. A list holds one entry per partner tag, so its length is
    bounded by the tag vocabulary, not by the posts.
    """
    counts = checkpointed(pair_counts(tagged_posts(posts)))
    adjacency = both_ways(counts.where(F.col("w") >= min_count)).groupBy(F.col("src").alias("name")).agg(
        F.sort_array(F.collect_list("dst")).alias("imports"))
    return tag_sizes(counts).join(adjacency, "name", "left").select(
        "name", "size", F.coalesce("imports", F.array().cast("array<string>")).alias("imports"))


def hashtag_edges(posts: DataFrame, node: str | None = None, min_count: int = 1) -> DataFrame:
    """``source, target, source_size, target_size``: the tag graph's edges in both directions.

    They come from the pair counts; no adjacency list is built. With ``node``
    only edges that begin or end there remain.
    """
    counts = checkpointed(pair_counts(tagged_posts(posts)))
    sizes = tag_sizes(counts)
    wanted = F.lit(True) if node is None else (F.col("a") == node) | (F.col("b") == node)
    edges = both_ways(counts.where(wanted & (F.col("w") >= min_count))).select(
        F.col("src").alias("source"), F.col("dst").alias("target"))
    for end in ("source", "target"):
        edges = edges.join(sizes.toDF(end, f"{end}_size"), end)
    return edges.select("source", "target", "source_size", "target_size")


class IterationStore:
    """Keeps the state of an iterative job: cached every round, checkpointed every few rounds.

    Caching keeps one job per round; the periodic reliable checkpoint bounds
    the lineage, so a lost executor recomputes at most ``every`` rounds.
    """

    def __init__(self, every: int = 5):
        self.every = every
        self.round = 0
        self.kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Keep a round's state, built from the round before, which stays cached until the next call.

        The caller runs an action on each round before keeping the next one,
        so only rounds that nothing reads any more are released.
        """
        self.round += 1
        if self.round % self.every == 0:
            kept = checkpointed(df)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.kept.append(kept)
        if len(self.kept) > 2:
            self.kept.pop(0).unpersist()
        return kept


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it (one contraction step).

    The large step moves the neighbours above a node, the small step those
    below it and the node itself; ``edges`` holds ``a > b`` before and after.
    """
    seen = edges
    if large:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = seen.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    around = seen.join(lowest, "a")
    if large:
        moved = around.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = around.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.toDF("a", "b"))
    return moved.where(F.col("a") > F.col("b")).distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether the edges ``a > b`` are not yet stars, each node pointing to the smallest around it."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    ends = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count(F.lit(1)).alias("n"))
    return not ends.where("up > 0 and n > 1").isEmpty()


EDGES_PER_TASK = 500_000  # a small graph is read by few tasks


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, label`` of every linked node that is not its component's smallest member.

    ``edges`` has ``src, dst`` in either direction. Alternating contraction
    steps turn every component into a star around its smallest member in
    about log(n) rounds, whatever the graph's diameter; each round reads only
    the checkpointed edges of the round before.
    """
    edges = checkpointed(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    while True:
        edges = edges.coalesce(1 + edges.count() // EDGES_PER_TASK)
        if not _unsettled(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        edges = checkpointed(_stars(_stars(edges, large=True), large=False))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest member of each node's component, for ``nodes`` with ``node``."""
    return nodes.select("node").join(component_labels(edges), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def hashtag_graph_components(posts: DataFrame) -> DataFrame:
    """``hashtag, component, size``: each tag's component (its smallest tag) and the component size.

    Tags of one post are connected through the post's smallest tag, which
    links them with one edge per tag instead of every pair.
    """
    tagged = tagged_posts(posts)
    # Every tag is a spoke of its post's hub (the hub of itself too), so one
    # distinct table gives the nodes (all spokes) and the edges (hub != spoke).
    star = checkpointed(tagged.select(F.array_min("tags").alias("hub"), F.explode("tags").alias("spoke")).distinct())
    nodes = star.select(F.col("spoke").alias("node")).distinct()
    edges = star.where(F.col("hub") != F.col("spoke")).select(F.col("hub").alias("src"), F.col("spoke").alias("dst"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("hashtag"), F.col("label").alias("component"),
                                              "size")


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
                      max_iterations: int = 1_000) -> DataFrame:
    """Stationary scores of the damped random walk on a weighted directed graph.

    ``nodes``: ``node``; ``edges``: ``src, dst, w``, between nodes. A node's
    score flows to its out-neighbours in proportion to edge weight; nodes
    without outgoing edges spread theirs evenly, as does the teleport share
    ``1 - damping``. All nodes without edges have one score, which follows from
    the others', so the rounds read linked nodes only. They stop when no score
    changes by more than ``tol`` relative, which leaves every score within about
    ``tol * damping / (1 - damping)`` of the fixed point.
    """
    nodes = checkpointed(nodes.select("node"))
    edges = checkpointed(edges.select("src", "dst", "w"))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    transitions = checkpointed(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    # Start from the teleport share plus the damped share in proportion to
    # each node's out-weight: for symmetric weights (co-occurrence) that is the
    # undamped walk's stationary vector, close to the fixed point, so fewer
    # rounds are needed. The fixed point does not depend on the start.
    total_weight = out_w.agg(F.sum("out_weight")).first()[0] or 1.0
    start = (1.0 - damping) / n
    store = IterationStore()
    scores = store.keep(ends.join(out_w.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.col("out_weight").isNotNull().alias("has_out"),
        (F.lit(start) + F.coalesce("out_weight", F.lit(0.0)) * F.lit(damping / float(total_weight))).alias("score")))
    dangling = F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)).alias("dangling")
    first = scores.agg(F.count(F.lit(1)).alias("linked"), dangling).first()
    alone = n - first["linked"]  # nodes without edges
    spread, lone_score = first["dangling"], start
    for _ in range(max_iterations):
        base = (1.0 - damping) / n + damping * (spread + alone * lone_score) / n
        flow = transitions.join(scores.select(F.col("node").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        new = store.keep(scores.join(flow, "node", "left").select(
            "node", "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
            F.col("score").alias("old")))
        stats = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("delta"), dangling).first()
        delta = max(stats["delta"] or 0.0, abs(base - lone_score) / base if alone else 0.0)
        scores, spread, lone_score = new.drop("old"), stats["dangling"], base
        if delta < tol:
            return nodes.join(scores.select("node", "score"), "node", "left").select(
                "node", F.coalesce("score", F.lit(lone_score)).alias("score"))
    raise RuntimeError(f"the rank did not settle within {max_iterations} rounds")


def hashtag_rank(posts: DataFrame, damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """``hashtag, score``: damped random-walk centrality in the weighted co-occurrence graph."""
    counts = checkpointed(pair_counts(tagged_posts(posts)))
    nodes = counts.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    edges = both_ways(counts)
    scores = weighted_pagerank(nodes, edges, damping=damping, tol=tol)
    return scores.select(F.col("node").alias("hashtag"), "score")
