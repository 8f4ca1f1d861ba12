"""Guarded collection of configuration-sized tables to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class TooLargeError(ValueError):
    """A table expected to be configuration-sized is larger than its bound."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Collect ``df`` only if it has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so an unexpectedly large table fails
    fast instead of flooding the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"{what} has more than {max_rows} rows")
    return rows
