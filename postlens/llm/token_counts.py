"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments at places where no token can cross, and a
binary tree over the segments holds the characters and tokens below each node.
An edit finds its segments through the tree, encodes them again, with
neighbours as far as the cut beside them is no longer a safe one, and corrects
the sums on the way up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.common import byte_pair_encoder, small_batches, tokenizer_folder

SEGMENT_CHARS = 256


# Where a safe cut may lie: at a space, or at a mark after a letter.
CUT = re.compile(r" |(?<=[^\W\d_])[^\w\s]")


def safe_cut(left: str, right: str) -> bool:
    """Whether tokens always end between two neighbouring texts.

    They do where a space follows something else than white space, and where a
    punctuation mark or symbol follows a letter, so text without spaces is cut
    too. A bar may belong to the special token, which is never cut.
    """
    if not left or not right:
        return False
    before, after = left[-1], right[0]
    if after == " ":
        return not before.isspace()
    return before.isalpha() and after != "|" and category(after)[0] in "PS"


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """The text in pieces of ``size`` characters or more that end at safe cuts."""
    out, start, at = [], 0, size
    while found := CUT.search(text, at):
        cut = found.start()
        at = cut + 1
        if safe_cut(text[cut - 1:cut], text[cut]):
            out.append(text[start:cut])
            start, at = cut, cut + size
    return [*out, text[start:]]


class SegmentTree:
    """Segments of one document with the sums of their characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        self.encoded = 0  # characters encoded since the tree was built
        self._build(text)
        self.encoded = 0

    def _tokens(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text) if text else 0

    def _build(self, text: str) -> None:
        self.leaves = segments(text)
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = ([0] * (2 * self.size) for _ in range(2))
        for k, leaf in enumerate(self.leaves, self.size):
            self.chars[k], self.tokens[k] = len(leaf), self._tokens(leaf)
        for k in range(self.size - 1, 0, -1):
            self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
            self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def total(self) -> int:
        """Tokens of the whole document."""
        return self.tokens[1]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds a character offset, and where that segment starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def _set(self, k: int, leaf: str) -> None:
        node = k + self.size
        more_chars, more_tokens = len(leaf) - self.chars[node], self._tokens(leaf) - self.tokens[node]
        self.leaves[k] = leaf
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end``; offsets beyond the text mean its end."""
        end = min(max(start, end), self.chars[1])
        start = min(max(start, 0), end)
        first, at = self._find(start)
        last = self._find(end)[0]
        old = "".join(self.leaves[first:last + 1])
        text = old[:start - at] + new + old[end - at:]
        while first and not safe_cut(self.leaves[first - 1], text):
            first -= 1
            text = self.leaves[first] + text
        while last + 1 < len(self.leaves) and not safe_cut(text, self.leaves[last + 1]):
            last += 1
            text += self.leaves[last]
        if len(text) > 16 * SEGMENT_CHARS and len(text) > 2 * len(old):
            # Much new text: cut it anew, or later edits would encode all of it.
            self._build("".join([*self.leaves[:first], text, *self.leaves[last + 1:]]))
            return
        self._set(first, text)
        for k in range(first + 1, last + 1):
            if self.leaves[k]:
                self._set(k, "")


def _count(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    encode = byte_pair_encoder(folder)
    for batch in batches:
        rows = []
        for text, edits in zip(batch["text"].to_pylist(), batch["edits"].to_pylist(), strict=True):
            tree = SegmentTree(text or "", lambda s: len(encode(s)))
            before = tree.total
            for e in edits or []:
                if e is not None:
                    tree.edit(e["start"] or 0, e["end"] or 0, e["text"] or "")
            rows.append((before, tree.total, tree.chars[1], tree.encoded))
        columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns],
                                         ["doc_id", "tokens_before", "tokens", "n_chars", "encoded_chars"])


def edited_token_counts(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, tokens_before, tokens, n_chars, encoded_chars`` of every row.

    ``documents`` has ``doc_id, text`` and ``edits``, an array of ``start,
    end, text`` that are applied in turn, each to the text the one before it
    left. ``encoded_chars`` is how much the edits made the tokenizer read
    again. Null texts are empty, null edits are none.
    """
    small_batches(documents.sparkSession)
    return documents.select("doc_id", "text", "edits").mapInArrow(
        partial(_count, folder=tokenizer_folder(folder)),
        "doc_id long, tokens_before long, tokens long, n_chars long, encoded_chars long")
