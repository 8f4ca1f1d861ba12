"""Helpers that several text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows per Arrow batch: texts run to megabytes, so batches stay short.
TEXT_BATCH_ROWS = 500
# Characters handled at once by the vectorised text code.
BLOCK_CHARS = 1 << 19


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in short batches, so that long ones fit a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def text_blocks(texts: list[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts with about ``limit`` characters in all: (position of the first, texts).

    Null texts become empty. A longer text has a block of its own.
    """
    first, block, size = 0, [], 0
    for k, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if block and size + len(text) > limit:
            yield first, block
            first, block, size = k, [], 0
        block.append(text)
        size += len(text) + 1
    if block:
        yield first, block


def code_points(text: str) -> np.ndarray:
    """The text's code points as 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a splitmix generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15  # an odd number, so that it has an inverse modulo 2**64


class RollingHash:
    """64-bit hashes of any pieces of a text, each in constant time.

    Prefix sums of characters times powers of an odd base; a piece's sum,
    divided by the power at its start, depends on its characters alone.
    """

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray):
        n = len(codes) + 1
        if len(RollingHash._powers) < n:
            size = max(n, BLOCK_CHARS * 2)
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * self._powers[:n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the pieces from ``starts`` to ``ends`` (exclusive)."""
        return mixed((self.sums[ends] - self.sums[starts]) * self._inverse[starts])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def tokenizer_folder(folder: str | None) -> str:
    """The folder with the vocabulary files: the argument, or else the variable TOKENIZER_DIR."""
    found = folder or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return found


# How text is cut before byte-pair merging; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The vocabulary's only special token, and its id.
END_OF_TEXT = {"<|endoftext|>": 50256}


def byte_pair_encoder(folder: str):
    """The byte-level vocabulary of ``byte_bpe_50k`` as a fast function from text to token ids.

    Text that spells the special token is that token, as in the vocabulary's
    own tokenizer.
    """
    import base64

    import tiktoken
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
    return partial(encoding.encode, allowed_special="all")


def ranked(rows: DataFrame, group: str, order: list[str], into: str, chunks: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``into``.

    A group may hold most of the rows: they are dealt into chunks by a hash of
    ``order``, numbered inside a chunk and moved up by the rows of the chunks
    before it. Only the chunk sizes of a group meet in one task.
    """
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_chunk").orderBy(*order)
    return rows.withColumn("_place", F.row_number().over(inside) - 1).join(sizes, [group, "_chunk"]) \
        .withColumn(into, F.col("_before") + F.col("_place")).drop("_chunk", "_place", "_before")
