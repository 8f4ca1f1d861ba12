"""The trie of conversation prefixes, built from its leaves by truncation peeling.

Every distinct sequence of first turns is a node. The table of nodes is made
from the deepest level upwards: the conversations that end at a depth join the
nodes that survive there, rows of one sequence become one node, and each node
loses its last turn to meet its siblings one level up. Counts are summed on the
way, so a node is complete as soon as it is found, and partial sums before each
shuffle keep a very common first turn from filling one task.

Equal conversations are one row from the start. What a conversation shares with
no other needs no company: those turns are unfolded at once, and peeling begins
at the deepest level that two different conversations share. It takes one job
for each such level. Turns are known by digests; texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpointed, scratch_path

ROOT = b""  # the key of the sequence without turns
TIE_CHARS = 40  # characters of a text that order turns of one number
IDS_PER_PIECE = 500  # conversation ids written into one piece of a list


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` of a table ``conv_id, turn, role, text``: one row per conversation.

    ``turns`` holds each turn's digest and the UTF-8 bytes of its text, ordered
    by ``turn``, null first; equal numbers by role, the first characters of the
    text, and digest. A null role or text is an empty one, repeated rows are turns of their own, and rows
    without a ``conv_id`` belong to no conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("start"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["size"])).alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of every prefix of each conversation, and the text bytes up to its end."""
    for batch in batches:
        ends, keys, totals = [], [], []
        for turns in batch["turns"].to_pylist():
            key, total, path, sums = ROOT, 0, [], []
            for turn in turns or []:
                key = hashlib.blake2b(key + turn["digest"], digest_size=16).digest()
                total += turn["size"]
                path.append(key)
                sums.append(total)
            ends.append(key)
            keys.append(path)
            totals.append(sums)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(ends, pa.binary()), pa.array(keys, pa.list_(pa.binary())),
             pa.array(totals, pa.list_(pa.int64()))], ["conv_id", "key", "keys", "totals"])


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined pieces of the sorted ids of each key."""
    key, ids = None, []

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [key], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

    for batch in batches:
        done = []
        for k, conv in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if ids and (k != key or len(ids) == IDS_PER_PIECE):
                done.append(piece())
                ids = []
            key = k
            ids.append(conv)
        yield from done
    if ids:
        yield piece()


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces in their order, fed one by one."""
    key, state = None, None
    for batch in batches:
        keys, digests = [], []
        for k, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if state is not None and k == key:
                state.update(b",")
            else:
                if state is not None:
                    keys.append(key)
                    digests.append(state.hexdigest())
                key, state = k, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends"])
    if state is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends": [state.hexdigest()]})


def _end_lists(paths: DataFrame) -> DataFrame:
    """``key, ends``: the digest of the ascending ids of the conversations that end at each key.

    A key may hold most conversations, so ids are sorted by range and joined to
    pieces where they lie; only the pieces of a key pass through one task.
    """
    pieces = paths.select("key", "conv_id").orderBy("key", "conv_id").mapInArrow(
        _id_pieces, "key binary, first long, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_list_digests, "key binary, ends string")


def _total(depth: Column | int) -> Column:
    """Text bytes of the first ``depth`` turns."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth > 0, F.try_element_at("totals", depth)).otherwise(F.lit(0))


def _key(depth: Column | int) -> Column:
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth > 0, F.try_element_at("keys", depth)).otherwise(F.lit(ROOT))


def _with_shared_depth(classes: DataFrame) -> DataFrame:
    """``classes`` with ``shared``, the longest prefix that another class has too, and ``length``."""
    prefixes = classes.select("key", F.posexplode("keys").alias("at", "prefix"))
    common = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("prefix")
    reach = prefixes.join(common, "prefix").groupBy("key").agg((F.max("at") + 1).alias("shared"))
    return classes.join(reach, "key", "left").withColumn("shared", F.coalesce("shared", F.lit(0))) \
        .withColumn("length", F.size("keys"))


def _levels(entries: DataFrame, folder: str) -> None:
    """Peel ``entries`` from their deepest level to the root; each level's nodes become a part of ``folder``."""
    spark = entries.sparkSession
    deepest = entries.agg(F.max("shared")).first()[0]
    above = None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        rows = entries.where(F.col("shared") == depth).drop("shared")
        if above is not None:
            rows = rows.unionByName(above)
        nodes = rows.groupBy(_key(depth).alias("key")).agg(
            F.min("conv_id").alias("conv_id"), F.any_value("keys").alias("keys"), F.any_value("totals").alias("totals"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends").alias("ends"))
        nodes = nodes.withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves"))) \
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * (_total(depth) - _total(depth - 1)))
        path = f"{folder}/depth={depth}"
        nodes.write.parquet(path)
        above = spark.read.schema(nodes.schema).parquet(path).select(
            F.slice("keys", 1, max(0, depth - 1)).alias("keys"), F.slice("totals", 1, max(0, depth - 1)).alias("totals"),
            "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
            F.lit(None).cast("string").alias("ends"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie over ``conversations`` (``conv_id, turns`` as by :func:`ordered_turns`).

    A node is ``conv_id`` (its smallest member) and ``depth``: the first
    ``depth`` turns of that conversation. ``parent_conv_id`` is null for the
    root; ``n_convs`` counts members, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the childless nodes at or below. ``saved_tokens`` is what
    storing each node's last text once saves at and below it, in bytes.
    ``ends_sha256`` is the digest of the comma-joined ascending ids of the
    members that end here. A conversation without turns ends at the root; no
    conversations give no nodes. ``conv_id`` is unique and not null.
    """
    spark = conversations.sparkSession
    paths = checkpointed(conversations.select("conv_id", "turns").mapInArrow(
        _paths, "conv_id long, key binary, keys array<binary>, totals array<long>"))
    classes = paths.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                       F.any_value("keys").alias("keys"), F.any_value("totals").alias("totals"))
    classes = checkpointed(_with_shared_depth(checkpointed(classes.join(_end_lists(paths), "key"))))

    alone = F.col("length") > F.col("shared")  # the rest of the conversation is its own
    copies = F.col("n_convs") - 1
    one = F.when(alone, 1).otherwise(0).cast("long")
    folder = scratch_path(spark, "trie")
    _levels(classes.select(
        "shared", F.slice("keys", F.lit(1), F.col("shared")).alias("keys"),
        F.slice("totals", F.lit(1), F.col("shared")).alias("totals"), "conv_id", "n_convs",
        one.alias("n_children"), one.alias("n_leaves"),
        (copies * (_total(F.col("length")) - _total(F.col("shared")))).alias("saved_tokens"),
        F.when(~alone, F.col("ends")).alias("ends")), folder)

    own = classes.where(alone).select("*", F.explode(F.sequence(F.col("shared") + 1, F.col("length"))).alias("depth"))
    last = F.col("depth") == F.col("length")
    own = own.select(
        "conv_id", "depth", (F.col("depth") == F.col("shared") + 1).alias("joins"), _key(F.col("shared")).alias("parent"),
        "n_convs", F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        (copies * (_total(F.col("length")) - _total(F.col("depth") - 1))).alias("saved_tokens"),
        F.when(last, F.col("ends")).alias("ends"))
    if classes.isEmpty():
        return _named(own.withColumn("parent_conv_id", F.lit(None).cast("long")))
    common = spark.read.parquet(folder)
    inner = common.where("depth > 0").select(
        "conv_id", "depth", F.element_at(F.concat(F.array(F.lit(ROOT)), "keys"), F.col("depth")).alias("parent"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")
    parents = common.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = inner.unionByName(own.where("joins").drop("joins")).join(parents, "parent")
    root = common.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    rest = own.where("not joins").withColumn("parent_conv_id", F.col("conv_id"))
    return _named(joined).unionByName(_named(rest)).unionByName(_named(root))


def _named(nodes: DataFrame) -> DataFrame:
    return nodes.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
