"""postlens: Spark-native analytics for archives and streams of social-media posts.

The package is a set of plain functions that take and return Spark DataFrames.
Sources read the landed archive and its lookups, operators express each
analytic as one Catalyst plan, and sinks publish the results as tables, text
or JSON collections, in batch or with Structured Streaming.
"""

__all__ = ["session", "lexicon"]
