"""Shared set-up of the runnable queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.lexicon import Lexicon
from postlens.operators.posts import current_posts
from postlens.session import configure
from postlens.sources.tables import Tables


def open_tables(spark: SparkSession, base: str) -> Tables:
    """Apply the session settings and give access to the tables under ``base``."""
    configure(spark)
    return Tables(spark, base)


def lexicon_of(t: Tables) -> Lexicon:
    """The lexicon table of the folder, collected under its size bound."""
    return Lexicon.from_table(t.lexicon)


def current_of(t: Tables) -> DataFrame:
    """The archive reduced to one row per post, the latest fetch winning."""
    return current_posts(t.posts, t.fetch_pages)


def newest_run_start(pages: DataFrame) -> datetime | None:
    """First request of the newest collection run; null for an empty ledger."""
    return pages.groupBy("run_id").agg(F.min("fetched_at").alias("start")).agg(F.max("start")).first()[0]
