"""Benchmark passages inside documents, found by edit distance.

A passage with scattered edits still holds unedited stretches of its item. How
long the longest one is at least, in nearly all cases, follows from the item's
length and its most edits; every place where a document repeats so many
characters of the item is looked at. There the edit distance between the text
and the 64 characters of the item around the stretch is computed for many
places at once, and where it is small, the exact distance to the whole item
decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.bounded import collect_bounded
from postlens.llm.common import RollingHash, code_points, small_batches, text_blocks

MOST_EDITS = 0.2  # of an item's characters
RECALL = 0.99  # share of passages with the most edits, at random places, that keep a stretch of the length looked for
STRETCHES = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 16)  # lengths looked for; each takes a pass over the text
PIECE, STEP = 64, 32  # characters of an item compared at once, and from one such piece to the next
# A piece may have more edits than the whole: this share more of its characters, and its place may be off by as much.
MORE_EDITS = 0.12
LETTERS = 128  # groups of characters that the first comparison tells apart
ITEMS_PER_BLOCK = 5_000  # items that one pass over the documents looks for
# An item needs so many words, or so many characters, to be told from ordinary text; fewer where words have no spaces.
LEAST_WORDS, LEAST_CHARS, LEAST_UNSPACED = 3, 20, 8
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


@dataclass
class Plain:
    """Texts in lower case with single spaces, one after the other, and where each character came from."""

    codes: np.ndarray
    origin: np.ndarray
    ends: np.ndarray  # of the texts


_LOWER: list[np.ndarray] = []


def plain(texts: list[str]) -> Plain:
    """Reduce texts to what is compared: neither case nor the kind of white space counts."""
    if not _LOWER:
        table = np.arange(0x110000, dtype=np.uint32)
        for c in range(0x110000):
            low = chr(c).lower()
            table[c] = 32 if chr(c).isspace() else ord(low) if len(low) == 1 else c
        _LOWER.append(table)
    codes = _LOWER[0][code_points("\n".join(texts) + "\n")]
    blank = codes == 32
    kept = np.flatnonzero(~blank | ~np.concatenate(([True], blank[:-1])))
    ends = np.searchsorted(kept, np.cumsum([len(t) + 1 for t in texts]))
    return Plain(codes[kept], kept, ends)


@cache
def stretch_length(length: int, edits: int, recall: float = RECALL) -> int:
    """The longest of ``STRETCHES`` that a text keeps unedited somewhere with probability ``recall``.

    The edits hit different characters, each set of them equally likely.
    """
    def kept(n: int) -> float:
        # Inclusion and exclusion over the gaps between edits that have n characters or more.
        shorter = sum((-1) ** k * comb(edits + 1, k) * comb(length - k * n, edits)
                      for k in range(edits + 2) if length - k * n >= edits)
        return 1 - shorter / comb(length, edits)
    return max((n for n in STRETCHES if n <= length and kept(n) >= recall), default=1)


def stretch_hashes(text: RollingHash, n: int) -> np.ndarray:
    """Hash of the ``n`` characters from each position on."""
    count = max(0, len(text.sums) - n)
    return (text.sums[n:] - text.sums[:count]) * text._inverse[:count]


def closest(item: str, text: str) -> tuple[int, int]:
    """(edit distance, end) of the stretch of ``text`` closest to ``item``, by bit-parallel columns."""
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = every, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (every & ~(diagonal | up)), up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = (right << 1) & every, (left << 1) & every
        up, down = left | (every & ~(diagonal | down | right)) & every, right & (diagonal | down)
        best = min(best, (score, end))
    return best


@dataclass
class Stretches:
    """All stretches of one length in the items, by sorted hashes."""

    hashes: np.ndarray
    place: np.ndarray  # in the items' characters
    seen: np.ndarray  # by a hash's first bits, whether there is one


@dataclass
class Items:
    """Benchmark items, their stretches by length, and the pieces that are compared first."""

    ids: list[int]
    texts: list[str]
    codes: np.ndarray
    first: np.ndarray  # where each item starts in the characters
    stretches: dict[int, Stretches]
    piece: np.ndarray  # number of each item's first piece
    piece_start: np.ndarray  # in the item
    piece_length: np.ndarray
    masks: np.ndarray  # by piece and group of characters, the places in the piece that hold one of the group


SEEN_BITS = 22


def long_enough(text: str) -> bool:
    """Whether an item can be told from ordinary text."""
    return len(text.split()) >= LEAST_WORDS or len(text) >= LEAST_CHARS or len(_UNSPACED.findall(text)) >= LEAST_UNSPACED


def indexed(ids: list[int], texts: list[str], most_edits: float = MOST_EDITS) -> Items:
    """Hash every stretch of the length that the item's size asks for, and cut the items into pieces."""
    plain_texts = []
    for text in texts:
        found = plain([text])
        plain_texts.append("".join(map(chr, found.codes)).strip())
    codes = code_points("".join(plain_texts))
    first = np.cumsum([0, *map(len, plain_texts)])
    places: dict[int, list[np.ndarray]] = {}
    piece, starts, lengths = [], [], []
    for k, text in enumerate(plain_texts):
        piece.append(len(starts))
        if not long_enough(text):
            continue
        n = stretch_length(len(text), int(most_edits * len(text)))
        places.setdefault(n, []).append(np.arange(first[k], first[k + 1] - n + 1))
        last = max(0, len(text) - PIECE)
        starts += [min(at, last) for at in range(0, last + STEP, STEP)]
        lengths += [min(PIECE, len(text))] * (len(starts) - len(lengths))
    hashed, stretches = RollingHash(codes), {}
    for n, found in places.items():
        place = np.concatenate(found)
        hashes = stretch_hashes(hashed, n)[place]
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << SEEN_BITS, bool)
        seen[hashes >> np.uint64(64 - SEEN_BITS)] = True
        stretches[n] = Stretches(hashes[order], place[order], seen)
    masks = np.zeros((len(starts), LETTERS), np.uint64)
    owner = np.searchsorted(piece, np.arange(len(starts)), side="right") - 1
    for k, (start, length) in enumerate(zip(starts, lengths, strict=True)):
        # A short piece fills the upper bits; the places below match anything.
        masks[k] = (1 << (PIECE - length)) - 1
        for bit, c in enumerate(codes[first[owner[k]] + start:][:length].tolist(), PIECE - length):
            masks[k, c % LETTERS] |= np.uint64(1 << bit)
    return Items(ids, plain_texts, codes, first, stretches, np.array(piece, int), np.array(starts, int),
                 np.array(lengths, int), masks)


def least_edits(masks: np.ndarray, piece: np.ndarray, length: np.ndarray, letters: np.ndarray, start: np.ndarray,
                steps: int) -> np.ndarray:
    """Edit distance of each piece to the closest stretch of the ``steps`` characters from its ``start`` on.

    The columns of ``closest``, for many pieces at once.
    """
    up = ~np.uint64(0) << (PIECE - length).astype(np.uint64)
    down = np.zeros(len(piece), np.uint64)
    score = length.astype(np.int64)
    best, row, masks, one = score.copy(), piece * LETTERS, masks.ravel(), np.uint64(1)
    for step in range(steps):
        same = masks[row + letters[start + step]]
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up), up & diagonal
        score += (left.view(np.int64) >> 63) - (right.view(np.int64) >> 63)
        right, left = right << one, left << one
        up, down = left | ~(diagonal | right), right & diagonal
        np.minimum(best, score, out=best)
    return best


def similar_places(found: Plain, items: Items, most_edits: float) -> set[tuple[int, int]]:
    """(item number, start) wherever the text around a common stretch is like the item's; starts are about right."""
    hashed, near = RollingHash(found.codes), set()
    slack = int(np.ceil(MORE_EDITS * PIECE)) + int(most_edits * STEP)
    steps = PIECE + 2 * slack
    letters = np.concatenate((np.full(steps, 32), found.codes % LETTERS, np.full(2 * steps, 32))).astype(np.int64)
    for n, known in items.stretches.items():
        hashes = stretch_hashes(hashed, n)
        at = np.flatnonzero(known.seen[hashes >> np.uint64(64 - SEEN_BITS)])
        left = np.searchsorted(known.hashes, hashes[at])
        count = np.searchsorted(known.hashes, hashes[at], side="right") - left
        at, left, count = at[count > 0], left[count > 0], count[count > 0]
        ends = np.cumsum(count)
        for low in range(0, int(ends[-1]) if len(ends) else 0, 1 << 13):
            pair = np.arange(low, min(low + (1 << 13), ends[-1]))
            hit = np.searchsorted(ends, pair, side="right")
            text, place = at[hit], known.place[left[hit] + pair - (ends[hit] - count[hit])]
            item = np.searchsorted(items.first, place, side="right") - 1
            offset = place - items.first[item]
            # A stretch that goes on to the left has been met one character earlier.
            new = (offset == 0) | (text == 0) | (items.codes[place - 1] != found.codes[text - 1])
            text, item, offset = text[new], item[new], offset[new]
            pieces = np.append(items.piece, len(items.piece_start))
            piece = np.clip(items.piece[item] + (offset + n // 2 - PIECE // 2 + STEP // 2) // STEP, items.piece[item],
                            pieces[item + 1] - 1)
            length = items.piece_length[piece]
            start = np.maximum(text - (offset - items.piece_start[piece]) - slack, -steps) + steps
            edits = least_edits(items.masks, piece, length, letters, start, steps)
            like = edits <= np.ceil((most_edits + MORE_EDITS) * length)
            near.update(zip(item[like].tolist(), (text - offset)[like].tolist(), strict=True))
    return near


def leaks(texts: list[str], items: Items, most_edits: float) -> list[tuple[int, int, int, int, int]]:
    """(text number, item number, start, end, edits) of every item found in the texts."""
    found = plain(texts)
    near = similar_places(found, items, most_edits)
    out, done = [], {}
    for item, start in sorted(near):
        wanted = items.texts[item]
        allowed = int(most_edits * len(wanted))
        text = int(np.searchsorted(found.ends, max(start, 0) + len(wanted) // 2, side="right"))
        if start <= done.get((item, text), -1) or text >= len(texts):
            continue
        first = max(start - allowed, found.ends[text - 1] if text else 0)
        around = "".join(map(chr, found.codes[first:min(start + len(wanted) + allowed, found.ends[text])]))
        edits, end = closest(wanted, around)
        if edits > allowed:
            continue
        _, back = closest(wanted[::-1], around[:end][::-1])
        base = sum(len(t) + 1 for t in texts[:text])
        begin, last = first + end - back, first + end - 1
        out.append((text, item, int(found.origin[begin]) - base, int(found.origin[last]) - base + 1, edits))
        done[item, text] = last - len(wanted) // 2  # windows of the same occurrence
    return out


def _find(batches: Iterator[pa.RecordBatch], items: Items, most_edits: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, block in text_blocks(batch["text"].to_pylist()):
            rows = np.array(leaks(block, items, most_edits), np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows[:, 0] + first)),
                 pa.array([items.ids[k] for k in rows[:, 1]], pa.int64()), *map(pa.array, rows[:, 2:].T)],
                ["doc_id", "item_id", "start", "end", "edits"])


def item_blocks(benchmark: DataFrame, most_edits: float) -> list[Items]:
    """The benchmark's items in blocks of bounded size, each small enough to send to every task."""
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    parts = -(-rows.count() // (ITEMS_PER_BLOCK // 2))
    blocks = []
    for part in range(parts):
        block = collect_bounded(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part),
                                ITEMS_PER_BLOCK, "a block of benchmark items")
        block.sort(key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
        blocks.append(indexed([r["item_id"] for r in block], [r["text"] for r in block], most_edits))
    return blocks


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: one row for each place where a document holds an item.

    ``edits`` is at most ``most_edits`` of the item's characters, white space
    and case apart; ``start`` and ``end`` are character offsets in the
    document. Null texts hold nothing, and repeated documents give repeated
    rows. Items too short for ``long_enough`` aren't looked for.
    """
    small_batches(documents.sparkSession)
    docs = documents.select("doc_id", "text")
    schema = "doc_id long, item_id long, start long, end long, edits long"
    found = [docs.mapInArrow(partial(_find, items=items, most_edits=most_edits), schema)
             for items in item_blocks(benchmark, most_edits)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)


def _clean(batches: Iterator[pa.RecordBatch], items: Items, most_edits: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hit = np.zeros(batch.num_rows, bool)
        for first, block in text_blocks(batch["text"].to_pylist()):
            for text, *_ in leaks(block, items, most_edits):
                hit[first + text] = True
        yield batch.filter(pa.array(~hit))


def without_leaks(documents: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with all their columns."""
    small_batches(documents.sparkSession)
    for items in item_blocks(benchmark, most_edits):
        documents = documents.mapInArrow(partial(_clean, items=items, most_edits=most_edits), documents.schema)
    return documents
