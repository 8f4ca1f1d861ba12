"""Packing of tokenised documents into fixed-length training sequences.

Only piece lengths decide how pieces combine, and there are at most as many
lengths as a sequence has tokens. So the pieces are counted by length, the
counts are combined into sequence patterns, and each piece finds its sequence
by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import byte_pair_encoder, ranked, small_batches, tokenizer_folder
from postlens.session import checkpointed

SEQUENCE_TOKENS = 2048
LONG_SHARE = 0.9  # an exact fill holds a piece at least this long against the longest that fits


def _cut(batches: Iterator[pa.RecordBatch], folder: str, limit: int) -> Iterator[pa.RecordBatch]:
    encode = byte_pair_encoder(folder)
    for batch in batches:
        rows = []
        for row, text in enumerate(batch["text"].to_pylist()):
            ids = array("I", encode(text or ""))
            ids.append(0)
            data, n = memoryview(ids.tobytes()), len(ids)
            for piece, end in enumerate(range(n % limit or limit, n + 1, limit)):
                start = max(0, end - limit)
                rows.append((row, piece, start, end - start, zlib.crc32(data[4 * start:4 * end])))
        rows, *columns = np.array(rows, np.int64).reshape(-1, 5).T
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(documents: DataFrame, folder: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces.

    A document is its token ids and a closing 0; a null text has no others.
    One longer than ``limit`` is cut so that only its first piece is shorter.
    """
    small_batches(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        partial(_cut, folder=tokenizer_folder(folder), limit=limit),
        "doc_id long, piece int, start long, length long, ids_crc32 long")


def _most(lengths: list[int], left: np.ndarray) -> int:
    """How often the lengths can be taken together from what is left."""
    return min(int(left[x]) // lengths.count(x) for x in set(lengths))


class ExactFills:
    """Finds lengths still available that add up to a sum, remembering for every sum where its first ones stand.

    Pieces are only ever used up, so a combination that has run out never
    returns and no combination of a sum is looked at again after it failed.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        self.pairs: dict[int, int] = {}  # sum -> larger length of its first pair
        self.triples: dict[int, int] = {}  # sum -> largest length of its first triple

    def _halves(self, total: int) -> int:
        """Larger length of the available pair closest to two halves; ``total`` if there is none."""
        large = np.arange(self.pairs.get(total, (total + 1) // 2), total)
        found = np.flatnonzero((self.left[large] > 0) & (self.left[total - large] > (large * 2 == total)))
        return int(large[found[0]]) if len(found) else total

    def pair(self, total: int) -> list[int]:
        self.pairs[total] = large = self._halves(total)
        return [large, total - large] if large < total else []

    def triple(self, total: int) -> list[int]:
        for x in np.flatnonzero(self.left[:self.triples.get(total, total - 2) + 1])[::-1].tolist():
            if 3 * x < total:  # the largest of three is at least a third
                break
            self.triples[total] = x
            self.left[x] -= 1
            large = self._halves(total - x)
            self.left[x] += 1
            if large < total - x:
                return [x, large, total - x - large]
        self.triples[total] = -1
        return []

    def find(self, total: int) -> list[int]:
        """One, two or three available lengths that fill ``total``, else the longest that fits.

        Some length must fit. Fills of short pieces alone are left out: later
        gaps need those pieces, while the long ones would open sequences.
        """
        if self.left[total]:
            return [total]
        longest = int(np.flatnonzero(self.left[:total])[-1])
        for search in (self.pair, self.triple):
            fill = search(total)
            if fill and max(fill) >= LONG_SHARE * longest:
                return fill
        return [longest]


def sequence_patterns(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences), which together use every piece once.

    The longest piece left opens a sequence. If one, two or three lengths fill
    the gap exactly they do; else the longest piece that fits goes in and the
    rest of the gap is tried again. A pattern repeats while its pieces last.
    """
    left = np.zeros(limit + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    exact, out = ExactFills(left), []
    for longest in range(limit, 0, -1):
        while left[longest]:
            lengths, gap = [longest], limit - longest
            left[longest] -= 1
            while gap and left[:gap + 1].any():
                fill = exact.find(gap)
                for x in fill:
                    left[x] -= 1
                lengths += fill
                gap -= sum(fill)
            more = _most(lengths, left)
            for x in lengths:
                left[x] -= more
            out.append((lengths, 1 + more))
    return out


def _ranges(patterns: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length the runs of pieces in order: first piece, first sequence, offset in the sequence."""
    used: dict[int, int] = {}
    runs: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for lengths, times in patterns:
        offset = 0
        for x in lengths:
            runs.setdefault(x, []).append((used.get(x, 0), sequence, offset))
            used[x] = used.get(x, 0) + times
            offset += x
        sequence += times
    return {x: np.array(r, np.int64) for x, r in runs.items()}


def _place(batches: Iterator[pa.RecordBatch], ranges: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        number, length = batch["number"].to_numpy(), batch["length"].to_numpy()
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for x in np.unique(length):
            at = np.flatnonzero(length == x)
            run = ranges[int(x)][np.searchsorted(ranges[int(x)][:, 0], number[at], side="right") - 1]
            sequence[at], offset[at] = run[:, 1] + number[at] - run[:, 0], run[:, 2]
        kept = batch.drop_columns(["number"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                         [*kept.schema.names, "sequence_id", "offset"])


def packed(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` tokens, at most ``limit`` to a sequence.

    ``pieces`` holds ``doc_id, piece, start, length, ids_crc32``. The plan
    that goes to the tasks depends on the number of lengths, not of pieces.
    """
    pieces = checkpointed(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    numbered = ranked(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"], into="number")
    return numbered.mapInArrow(
        partial(_place, ranges=_ranges(sequence_patterns(counts, limit))),
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema if f.name != "number")
        + ", sequence_id long, offset long")


def fill_rate(packed_pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> float:
    """Share of the sequences' tokens that hold text; 0 without sequences."""
    used, sequences = packed_pieces.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    return used / (sequences * limit) if sequences else 0.0
