"""Passages that an earlier document holds already, found word by word and cut.

A window is a fixed number of consecutive words. Comparing all windows of all
documents would shuffle a row per word, so each window is first represented by
the smallest hash among its short word runs, its anchor: equal windows have
equal anchors, and neighbouring windows mostly share one. A document is a list
of stretches, runs of windows with one anchor, known by the hash of their words.

A stretch seen in an earlier document is a repetition as a whole. Only where one
anchor leads different stretches are single windows compared, one copy of each
stretch; these comparisons are grouped sums, which a very common passage can't
crowd into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import RollingHash, code_points, mixed, runs, small_batches, text_blocks
from postlens.session import checkpointed, scratch_path

WINDOW = 50
RUNS = 32  # word runs in a window that compete for its anchor


class Words:
    """The words of several texts, with the anchors of their windows."""

    def __init__(self, texts: list[str], window: int):
        codes = code_points("\n".join(texts))
        self.starts, self.ends = runs(~((codes == 32) | ((codes >= 9) & (codes <= 13))))
        self.hashes = RollingHash(RollingHash(codes).of(self.starts, self.ends))
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.offsets = text_ends - [len(t) + 1 for t in texts]  # where each text begins
        # Words before each text; the last entry counts all.
        self.first = np.concatenate(([0], np.searchsorted(self.starts, text_ends)))
        self.window = window

    def windows(self, starts: np.ndarray, count: int | np.ndarray = 1) -> np.ndarray:
        """Hashes of the words that ``count`` windows from each start cover."""
        return self.hashes.of(starts, starts + self.window - 1 + count)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word, number of windows and anchor of every run of windows with one anchor."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        competing = min(RUNS, self.window)
        length = self.window - competing + 1
        n = max(0, len(text) - self.window + 1)
        if not n:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        at = np.arange(len(text) - length + 1)
        low = self.hashes.of(at, at + length)
        wide = 1
        while wide < competing:
            step = min(wide, competing - wide)
            low = np.minimum(low[:-step], low[step:])
            wide += step
        inside = text[:n] == text[self.window - 1:]
        new = np.concatenate(([True], (low[1:n] != low[:n - 1]) | (text[1:n] != text[:n - 1]) | ~inside[:n - 1]))
        first = np.flatnonzero(new & inside)
        # A run ends where the next one begins or where its text has no further window.
        stops = np.append(np.flatnonzero(new | ~inside), n)
        count = stops[np.searchsorted(stops, first, side="right")] - first
        return text[first], first, count, low[first]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, to be shuffled at less than half their size."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = [pack((text or "").encode()) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(packed, pa.binary())],
                                         ["doc_id", "text_hash", "packed"])


def _unpacked(batch: pa.RecordBatch) -> list[str]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(packed).decode() for packed in batch["packed"].to_pylist()]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_blocks(batch["text"].to_pylist()):
            words = Words(texts, window)
            text, first, count, anchor = words.stretches()
            rows = pa.array(text + at)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(first - words.first[text], pa.int32()),
                 pa.array(count, pa.int32()), _signed(anchor), _signed(words.windows(first, count))],
                ["doc_id", "text_hash", "at", "n", "anchor", "words"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the stretches listed for each text."""
    for batch in batches:
        for at, texts in text_blocks(_unpacked(batch)):
            words = Words(texts, window)
            listed = batch["stretches"].slice(at, len(texts))
            part = listed.flatten()
            sizes = listed.value_lengths().to_numpy(zero_copy_only=False)
            first = part.field("at").to_numpy() + np.repeat(words.first[:-1], sizes)
            count = part.field("n").to_numpy()
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays(
                [part.field("anchor").take(pa.array(row)), part.field("words").take(pa.array(row)),
                 batch["doc_id"].slice(at, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), sizes)[row])),
                 pa.array(place, pa.int32()), _signed(mixed(words.windows(first[row] + place)))],
                ["anchor", "words", "first_id", "place", "window"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its repeated windows cover."""
    for batch in batches:
        for at, texts in text_blocks(_unpacked(batch)):
            words = Words(texts, window)
            found = batch["repeated"].slice(at, len(texts)).to_pylist()
            removed, kept = [], []
            for k, text in enumerate(texts):
                low, high = words.first[k], words.first[k + 1]
                edges = np.zeros(high - low + 1, np.int64)
                for s in found[k] or []:
                    at_, count = (s["at"], s["n"]) if s["places"] is None else (s["at"] + np.array(s["places"]), 1)
                    np.add.at(edges, at_, 1)
                    np.add.at(edges, at_ + count + window - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                left = np.flatnonzero(~gone) + low
                kept.append(" ".join([text[a:b] for a, b in zip(
                    (words.starts[left] - words.offsets[k]).tolist(), (words.ends[left] - words.offsets[k]).tolist(), strict=True)]))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(texts)), pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def _texts(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, text``: the hash tells texts of a repeated id apart."""
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))


def _packed_texts(documents: DataFrame) -> DataFrame:
    return _texts(documents).mapInArrow(_packed, "doc_id long, text_hash long, packed binary")


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written and needs no more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_hash, at, n, places``: windows that also start in a document with a smaller ``doc_id``.

    They begin at word ``at``: ``n`` of them in a row or, where ``places`` is
    not null, only those so many words further on.
    """
    spark = documents.sparkSession
    small_batches(spark)
    docs = documents.where("doc_id is not null")
    folder = scratch_path(spark, "stretches")
    _texts(docs).mapInArrow(partial(_stretches, window=window),
                            "doc_id long, text_hash long, at int, n int, anchor long, words long").write.parquet(folder)
    stretches = spark.read.parquet(folder)
    # Most anchors occur in one document alone; what follows reads only the others.
    anchors = stretches.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = checkpointed(stretches.join(anchors.select("anchor"), "anchor"))
    _remove(spark, folder)
    same = ["anchor", "words"]
    kinds = checkpointed(shared.groupBy(*same).agg(
        F.min(F.struct("doc_id", "text_hash", "at", "n")).alias("first"), F.max("doc_id").alias("last")))
    mixed_ = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")

    # One copy of each stretch whose anchor leads others too, by the document that holds it.
    open_ = kinds.join(mixed_, "anchor").select("first.doc_id", "first.text_hash", F.struct("first.at", "first.n", *same).alias("s")) \
        .groupBy("doc_id", "text_hash").agg(F.collect_list("s").alias("stretches"))
    singles = checkpointed(_packed_texts(docs).join(open_, ["doc_id", "text_hash"]).select("doc_id", "packed", "stretches").mapInArrow(
        partial(_windows, window=window), "anchor long, words long, first_id long, place int, window long"))
    # Written on its own, so that adaptive execution can split the join of a very common window.
    earliest = singles.groupBy("anchor", "window").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"))
    earliest = checkpointed(earliest.where("low < high").select("anchor", "window", "low"))
    known = singles.join(earliest, ["anchor", "window"]).where("low < first_id").groupBy(*same).agg(
        F.collect_set("place").alias("places"))

    # The first document of a stretch repeats only the windows that others had before; later ones repeat it all.
    kinds = kinds.join(known, same, "left").select(*same, F.col("first.doc_id").alias("first_id"), "last", "places") \
        .where("first_id < last or places is not null")
    return shared.join(kinds, same).where("doc_id > first_id or places is not null").select(
        "doc_id", "text_hash", "at", "n", F.when(F.col("doc_id") == F.col("first_id"), F.col("places")).alias("places"))


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every row of ``documents``.

    Words are separated by ASCII white space and compared as they are. A word is
    removed if a window of ``window`` consecutive words that covers it also
    starts in a document with a smaller ``doc_id``, as the documents were
    before anything was removed. ``kept_text`` joins the other words by one
    space. Texts that are null, or shorter than a window, lose nothing. Rows
    that repeat an id are no smaller than each other, and rows without an id
    neither lose words nor take them from others. Other columns are ignored.
    """
    found = repeated_windows(documents, window).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("at", "n", "places")).alias("repeated"))
    return _packed_texts(documents).join(found, ["doc_id", "text_hash"], "left").select("doc_id", "packed", "repeated").mapInArrow(
        partial(_cut, window=window), "doc_id long, n_words long, n_removed long, kept_text string")
