"""Parsing of the collector's creation-time text.

The archive stores ``createdAt`` as US 12-hour text such as
``Mar 31, 2016 9:05:00 PM`` with no zone; it is read as wall-clock time in
UTC (the session zone set by :mod:`postlens.session`). Anything else (ISO
forms, junk, empty or null) parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of createdAt: English month abbreviation, day, year, 12-hour time.
CREATED_AT_FORMAT = "MMM d, yyyy h:mm:ss a"
# The same form once commas are removed, as the original hourly job parsed it.
CREATED_AT_FORMAT_NO_COMMAS = "MMM d yyyy h:mm:ss a"
# Label of an hour bucket: year, month, day and 24-hour hour.
HOUR_LABEL_FORMAT = "yyyy-MM-dd-HH"


def parse_created_at(text: Column) -> Column:
    """Timestamp of the creation text, null when it does not parse."""
    return F.try_to_timestamp(text, F.lit(CREATED_AT_FORMAT))


def parse_created_at_without_commas(text: Column) -> Column:
    """Timestamp of the creation text with every comma removed first, null when it does not parse."""
    return F.try_to_timestamp(F.regexp_replace(text, ",", ""), F.lit(CREATED_AT_FORMAT_NO_COMMAS))


def hour_label(ts: Column) -> Column:
    """``yyyy-MM-dd-HH`` label of a timestamp's hour."""
    return F.date_format(ts, HOUR_LABEL_FORMAT)


def legacy_parse_created_at(text: Column) -> Column:
    """Parse with commas removed, keeping only values of two or more characters."""
    usable = text.isNotNull() & (F.length(text) >= 2)
    return F.when(usable, F.try_to_timestamp(F.regexp_replace(text, ",", ""),
                                             F.lit(CREATED_AT_FORMAT_NO_COMMAS)))


def legacy_hour_label(ts: Column) -> Column:
    """Hour label with a zero-based month, as the original printer wrote it."""
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")
    return F.concat_ws("-", F.year(ts).cast("string"), two(F.month(ts) - 1),
                       two(F.dayofmonth(ts)), two(F.hour(ts)))
