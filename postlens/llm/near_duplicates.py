"""Near-duplicate documents by word shingles, with sequential Bayesian verification.

Documents with equal shingle sets form one class, so copies cost nothing
beyond their first row. Classes that share a band of their MinHash signatures
are candidates; signature batches are compared one after the other and a pair
is dropped as soon as its posterior chance of reaching the similarity falls
under a chosen miss probability; the survivors are compared on their full
sets.

Only connectedness matters, so a band bucket need not pair all its members.
First every member meets the bucket's head, the class that shares most buckets
with others, which tends to be the text that the others are copies of. Pairs
inside a component found that way need no look. The pairs that are left in a
bucket are compared in blocks of members, which yield the links alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import RollingHash, code_points, mixed, runs, small_batches, text_blocks
from postlens.operators.graph import component_labels
from postlens.session import checkpointed

BANDS = 20
BAND_ROWS = 5
HASHES = BANDS * BAND_ROWS
BATCH = 20  # signature values compared before each decision
BLOCK_SHINGLES = 1 << 15  # shingles in a block of members, about; a longer text has its own
SENT_ROWS = 2_000_000  # most rows of ids that are sent to every task; more are shuffled
MISS = 1e-4  # chance of a true link's being dropped that a decision accepts

_WEIGHTS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_FACTORS = ((mixed(np.arange(101, 101 + HASHES, dtype=np.uint64)) >> np.uint64(32)) | np.uint64(1)).astype(np.uint32)
_SHIFTS = (mixed(np.arange(901, 901 + HASHES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, as sorted 64-bit hashes.

    Words are separated by ASCII white space and compared with A-Z lowered. A
    text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    codes = code_points("\n".join(texts))
    codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
    starts, ends = runs(~((codes == 32) | ((codes >= 9) & (codes <= 13))))
    hashes = RollingHash(codes).of(starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(starts, text_ends)  # words up to the end of each text
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        joined += hashes[k:k + len(joined)] * _WEIGHTS[k]
    joined = mixed(joined)
    out, first = [], 0
    for end in last.tolist():
        n = end - first
        if n >= words:
            out.append(np.unique(joined[first:end - words + 1]))
        elif n:
            whole = (hashes[first:end] * _WEIGHTS[:n]).sum(dtype=np.uint64) + np.uint64(n)
            out.append(mixed(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
        first = end
    return out


def signature(shingles: np.ndarray) -> bytes:
    """The smallest value of each hash function over a set of shingles."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(folded), 8192):
        values = _FACTORS[:, None] * folded[None, k:k + 8192]
        values += _SHIFTS[:, None]
        np.minimum(low, (values ^ (values >> np.uint32(15))).min(axis=1), out=low)
    return low.tobytes()


def set_key(shingles: np.ndarray) -> bytes | None:
    """16 bytes that are equal for equal sets; null for the empty set."""
    if not len(shingles):
        return None
    again = mixed(shingles + np.uint64(0x5851F42D4C957F2D))
    return np.array([shingles.sum(dtype=np.uint64), again.sum(dtype=np.uint64) + np.uint64(len(shingles))]).tobytes()


def _profiles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_blocks(batch["text"].to_pylist()):
            sets = shingle_sets(texts, words)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(texts)), batch["text_hash"].slice(first, len(texts)),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.binary()),
                 pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "class_key", "signature"])


def _full_sets(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, texts in text_blocks(batch["text"].tolist()):
            sets = [s for s in shingle_sets(texts, words) if len(s)]
            yield pd.DataFrame({"class_key": [set_key(s) for s in sets], "shingles": [s.tobytes() for s in sets]})


def least_matches(similarity: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on) after each batch.

    With a uniform prior, the chance that the similarity is at least s after m
    matches in n values is that of at most m successes in n + 1 trials of s.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        out.append((n, m))
    return out


def _likely(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    needed = least_matches(similarity)
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(-1, HASHES) for c in ("sig_a", "sig_b"))
        alive, found = np.arange(len(batch)), np.zeros(len(batch), np.int64)
        for n, least in needed:
            found[alive] += (left[alive, n - BATCH:n] == right[alive, n - BATCH:n]).sum(axis=1)
            alive = alive[found[alive] >= least]
        yield batch.iloc[alive][["a", "b"]]


def _blocks_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between members of two blocks of one bucket that no earlier step joined."""
    needed = least_matches(percent / 100)
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            one, other = row["members"], row["others"]
            signs = [np.frombuffer(b"".join(m["signature"] for m in side), np.uint32).reshape(-1, HASHES)
                     for side in (one, other)]
            labels = {label: k for k, label in enumerate({m["label"] for side in (one, other) for m in side})}
            codes = [np.array([labels[m["label"]] for m in side]) for side in (one, other)]
            open_ = codes[0][:, None] != codes[1][None, :]
            if row["same"]:
                open_ &= np.tri(len(one), k=-1, dtype=bool)
            for band in range(row["band"]):  # a pair is compared in the first bucket that it shares
                at = slice(band * BAND_ROWS, (band + 1) * BAND_ROWS)
                open_ &= (signs[0][:, None, at] != signs[1][None, :, at]).any(axis=2)
            left, right = np.nonzero(open_)
            found = np.zeros(len(left), np.int64)
            for n, least in needed:
                found += (signs[0][left, n - BATCH:n] == signs[1][right, n - BATCH:n]).sum(axis=1)
                alive = found >= least
                left, right, found = left[alive], right[alive], found[alive]
            sets = [[np.frombuffer(m["shingles"], np.uint64) for m in side] for side in (one, other)]
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                common = len(np.intersect1d(sets[0][a], sets[1][b], assume_unique=True))
                if common * 100 >= (len(sets[0][a]) + len(sets[1][b]) - common) * percent:
                    out.append((one[a]["class_key"], other[b]["class_key"]))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.binary()) for k in (0, 1)], ["src", "dst"])


def _sent(ids: DataFrame) -> DataFrame:
    """A narrow table, marked to be sent to every task if it is small enough for that."""
    return F.broadcast(ids) if ids.limit(SENT_ROWS + 1).count() <= SENT_ROWS else ids


def _star_links(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the heads of buckets and the members they are similar to."""
    stars = members.where(F.col("head") != F.col("class_key")).select(
        F.col("head").alias("a"), F.col("class_key").alias("b")).distinct()
    side = {c: classes.select(F.col("class_key").alias(c), F.col("signature").alias(f"sig_{c}")) for c in "ab"}
    likely = stars.join(side["b"], "b").join(side["a"], "a").select("a", "b", "sig_a", "sig_b").mapInPandas(
        partial(_likely, similarity=percent / 100), "a binary, b binary")
    return checkpointed(
        likely.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
        .select("a", "b", "set_a", "set_b").mapInPandas(partial(_similar, percent=percent), "src binary, dst binary"))


def _similar(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept = []
        for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
            one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(one, other, assume_unique=True))
            kept.append(common * 100 >= (len(one) + len(other) - common) * percent)
        yield batch.loc[np.array(kept, bool), ["a", "b"]].set_axis(["src", "dst"], axis=1)


def _rest_links(members: DataFrame, labels: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that are in different components so far."""
    # A head has met every member of its bucket.
    placed = checkpointed(members.where(F.col("head") != F.col("class_key")).join(
        labels.withColumnRenamed("node", "class_key"), "class_key", "left").join(
        classes.select("class_key", "n_shingles"), "class_key").select(
        "bucket", "band", "class_key", "n_shingles", F.coalesce("label", "class_key").alias("label")))
    # Written on its own, so that adaptive execution can split the join of a very large bucket.
    volume = checkpointed(placed.groupBy("bucket").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).alias("parts"))
        .where("low != high").select("bucket", "parts"))
    # Members know their block before their sets join them, so no task meets the sets of a whole bucket.
    dealt = placed.join(volume, "bucket").select(
        "bucket", "band", "class_key", "label", F.pmod(F.xxhash64("class_key"), "parts").alias("part"))
    full = dealt.join(classes.select("class_key", "signature"), "class_key").join(sets, "class_key")
    blocks = checkpointed(full.groupBy("bucket", "band", "part").agg(
        F.collect_list(F.struct("class_key", "label", "signature", "shingles")).alias("members")))
    others = blocks.select("bucket", F.col("part").alias("other_part"), F.col("members").alias("others"))
    pairs = blocks.join(others, "bucket").where("part <= other_part").select(
        "band", (F.col("part") == F.col("other_part")).alias("same"), "members", "others")
    spark = labels.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "32")  # each row holds two blocks
    found = checkpointed(pairs.mapInArrow(partial(_blocks_links, percent=percent), "src binary, dst binary"))
    small_batches(spark)
    return found


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, group_key, component_id`` of every row of ``documents``.

    Documents are linked when their shingle sets share ``percent`` per cent of
    their union or more; linked documents have one ``group_key`` and, as
    ``component_id``, their smallest ``doc_id``. A null, empty or blank text
    has no shingles, no ``group_key`` and its own id. Repeated rows are equal
    documents. An id that is null never is a component's smallest unless all
    are null. Other columns are ignored.
    """
    small_batches(documents.sparkSession)
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    profiles = checkpointed(docs.mapInArrow(
        partial(_profiles, words=words),
        "doc_id long, text_hash long, n_shingles long, class_key binary, signature binary"))
    classes = checkpointed(profiles.where(F.col("class_key").isNotNull()).groupBy("class_key").agg(
        F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles")))

    width = BAND_ROWS * 4
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.col("signature").substr(k * width + 1, F.lit(width))))
    members = classes.select("class_key", F.posexplode(keys).alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Most classes share no bucket; what follows reads only those that do.
    members = checkpointed(members.join(shared, "bucket"))
    weight = members.groupBy("class_key").agg(F.sum("n").alias("weight"))
    heads = members.join(weight, "class_key").groupBy("bucket").agg(
        F.max(F.struct("weight", "class_key"))["class_key"].alias("head"))
    members = members.join(heads, "bucket").select("bucket", "band", "class_key", "head")
    ids = _sent(checkpointed(weight.join(classes, "class_key").select("first_id").distinct()))
    sets = checkpointed(
        docs.join(ids, docs["doc_id"].eqNullSafe(ids["first_id"]), "left_semi").select("text")
        .mapInPandas(partial(_full_sets, words=words), "class_key binary, shingles binary").dropDuplicates(["class_key"]))
    labels = component_labels(_star_links(members, classes, sets, percent))
    rest = _rest_links(members, labels, classes, sets, percent)
    labels = component_labels(labels.toDF("src", "dst").unionByName(rest)).withColumnRenamed("node", "class_key")
    grouped = classes.select("class_key", "first_id").join(labels, "class_key", "left").withColumn(
        "group_key", F.coalesce("label", "class_key"))
    # Written on its own, so that adaptive execution can split the join of a very large group.
    first = checkpointed(grouped.groupBy("group_key").agg(F.min("first_id").alias("component_id")))
    keys = grouped.select("class_key", "group_key").join(first, "group_key")
    return profiles.select("doc_id", "text_hash", "n_shingles", "class_key").join(keys, "class_key", "left").select(
        "doc_id", "text_hash", "n_shingles", "group_key",
        F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def deduplicated(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows without words are near duplicates of nothing and stay.
    """
    key = ["doc_id", "text_hash"]
    groups = checkpointed(near_duplicate_groups(documents, words, percent).where("group_key is not null").select(
        *key, "group_key", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("first")))
    # Only rows with their group's smallest id are compared with each other, so no task meets a whole group.
    firsts = groups.where("first").groupBy("group_key", *key).agg(F.count(F.lit(1)).alias("n"))
    best = firsts.groupBy("group_key").agg(F.min("text_hash").alias("best"))
    firsts = firsts.join(best, "group_key").withColumn("kept", F.col("text_hash") == F.col("best"))
    rows = groups.where("not first").select(*key, F.lit(False).alias("kept")).unionByName(
        firsts.where("not kept or n > 1").select(*key, "kept"))
    rows = checkpointed(rows.toDF("_id", "_hash", "kept"))

    hashed = documents.withColumn("_text_hash", F.xxhash64("text"))

    def those(some: DataFrame, how: str, of: DataFrame) -> DataFrame:
        some = _sent(some)
        return of.join(some, of["doc_id"].eqNullSafe(some["_id"]) & (of["_text_hash"] == some["_hash"]), how)

    # Only rows that occur more than once are compared whole.
    again = rows.where("kept")
    single = those(rows, "left_anti", hashed)
    repeated = those(again, "left_semi", hashed).dropDuplicates(["doc_id", "_text_hash"])
    return single.unionByName(repeated).drop("_text_hash")
