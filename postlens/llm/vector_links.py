"""Near-duplicate vectors by cross-polytope hashing.

Vectors are turned by fast Hadamard rotations; the nearest corner of the
cross-polytope, that is the largest coordinate and its sign, is a hash that
close vectors tend to share. A table joins as many hashes as the number of
vectors calls for, and a vector also looks into the buckets next to its own.
Candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import mixed
from postlens.operators.graph import component_labels
from postlens.session import checkpointed

SIMILARITY = 0.9
RECALL = 0.995  # of pairs right at the similarity; closer ones are found more surely
TURNS = 3  # sign changes and Hadamard transforms in one rotation


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Unit vectors, padded to a power of two, after one pseudo-random rotation."""
    size = 1 << max(1, ceil(log2(vectors.shape[1]))) if vectors.shape[1] > 1 else 2
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (TURNS, size))
    for turn in range(TURNS):
        out *= signs[turn]
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def corners(turned: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and the second nearest corner in the first ``width`` coordinates."""
    part = turned[:, :width]
    rows = np.arange(len(part))
    size = np.abs(part)
    best = size.argmax(axis=1)
    if width == 1:
        return (part[:, 0] < 0).astype(np.int64), (part[:, 0] >= 0).astype(np.int64)
    size[rows, best] = -1
    second = size.argmax(axis=1)
    return best * 2 + (part[rows, best] < 0), second * 2 + (part[rows, second] < 0)


def table_keys(vectors: np.ndarray, table: int, bits: int) -> np.ndarray:
    """Bucket keys of each vector in one table: its own first, then one for each hash moved to its second choice.

    Full hashes are joined until fewer bits are left than one has; the last
    hash uses only as many coordinates as those bits need.
    """
    full = max(2, ceil(log2(max(2, vectors.shape[1])))) + 1
    first, second, left = [], [], bits
    while left > 0:
        take = min(full, left)
        a, b = corners(rotated(vectors, table * 1000 + len(first)), 1 << (take - 1))
        first.append(a)
        second.append(b)
        left -= take
    choices = [first] + [[*first[:k], second[k], *first[k + 1:]] for k in range(len(first))]
    keys = np.zeros((len(vectors), len(choices)), np.uint64)
    for column, choice in enumerate(choices):
        key = np.full(len(vectors), table * 4096 + vectors.shape[1], np.uint64)
        for part in choice:
            key = mixed(key * np.uint64(1009) + part.astype(np.uint64))
        keys[:, column] = key
    return keys


def tables_needed(dimension: int, bits: int, similarity: float, recall: float, pairs: int = 2000) -> int:
    """How many tables find a pair at ``similarity`` with chance ``recall``, measured on random pairs."""
    rng = np.random.default_rng(11)
    one, other = rng.normal(size=(2, pairs, dimension))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    other = similarity * one + np.sqrt(1 - similarity ** 2) * other
    met = []
    for table in range(4):
        a, b = table_keys(one, table, bits), table_keys(other, table, bits)
        met.append((a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1))
    chance = min(0.999, max(float(np.mean(met)), 1e-3))
    return max(1, ceil(log(1 - recall) / log(1 - chance)))


def _stacked(column: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, their unit vectors in double precision) for each dimension in a column."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = []
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        vectors = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, n)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        out.append((rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
    return out


def _buckets(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["class_id"].to_numpy()
        for rows, vectors in _stacked(batch["embedding"]):
            for table in range(tables):
                keys = table_keys(vectors, table, bits)
                own = np.zeros(keys.shape, bool)
                own[:, 0] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[rows], keys.shape[1])), pa.array(keys.ravel().view(np.int64)),
                     pa.array(own.ravel())], ["class_id", "bucket", "own"])


def _close(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        close = np.zeros(batch.num_rows, bool)
        sides = [{len(v[0]): (r, v) for r, v in _stacked(batch[c])} for c in ("vector_a", "vector_b")]
        for n, (rows, left) in sides[0].items():
            if n in sides[1] and np.array_equal(rows, sides[1][n][0]):
                close[rows] = (left * sides[1][n][1]).sum(axis=1) >= similarity
        yield batch.select(["a", "b"]).filter(pa.array(close))


def usable(vector: Column) -> Column:
    """True for a vector with a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_links(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vec_id, embedding``.

    Two vectors are linked when their cosine is ``similarity`` or more.
    ``n_links`` counts the other rows a row is linked with, ``component_id``
    is the smallest id reachable over links. Equal vectors are compared once,
    as one class. A vector without a direction is linked with nothing, and so
    are vectors of different lengths.
    """
    rows = vectors.select("vec_id", "embedding")
    classes = checkpointed(rows.where(usable(F.col("embedding"))).groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("n")).withColumn(
        "class_id", F.monotonically_increasing_id()))
    count, dimension = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    bits = max(6, ceil(log2(count + 1)))
    tables = tables_needed(dimension or 1, bits, similarity, recall)
    buckets = checkpointed(classes.select("class_id", "embedding").mapInArrow(
        partial(_buckets, tables=tables, bits=bits), "class_id long, bucket long, own boolean"))
    own = buckets.where("own").select("bucket", F.col("class_id").alias("other"))
    pairs = buckets.join(own, "bucket").where("class_id != other").select(
        F.least("class_id", "other").alias("a"), F.greatest("class_id", "other").alias("b")).distinct()
    side = {c: classes.select(F.col("class_id").alias(c), F.col("embedding").alias(f"vector_{c}")) for c in "ab"}
    links = checkpointed(pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "vector_a", "vector_b")
                         .mapInArrow(partial(_close, similarity=similarity), "a long, b long"))

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(classes.select(F.col("class_id").alias("b"), "n"), "b").groupBy(
        F.col("a").alias("class_id")).agg(F.sum("n").alias("others"))
    labels = component_labels(links.toDF("src", "dst")).withColumnRenamed("node", "class_id")
    grouped = classes.join(linked, "class_id", "left").join(labels, "class_id", "left").select(
        "embedding", "first_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("label", "class_id").alias("label"))
    first = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(first, "label").select("embedding", "n_links", "component_id")
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
