"""Deterministic chart colours for result records.

Each channel is ``128 + (b mod 128)`` for the first three bytes ``b`` of the
MD5 digest of the label's UTF-8 bytes, written ``#RRGGBB`` in upper case: a
pastel that is stable across runs, unlike a random pick.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_color(label: Column) -> Column:
    """``#RRGGBB`` colour of a label column; null for a null label."""
    digest = F.md5(label.cast("binary"))

    def channel(i: int) -> Column:
        byte = F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int")
        return F.lit(128) + byte % 128

    return F.when(label.isNotNull(),
                  F.format_string("#%02X%02X%02X", channel(0), channel(1), channel(2)))
