"""Running mention counts of the tracked hashtags, republished after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import space_tokens
from postlens.lexicon import Lexicon
from postlens.sources.collections import write_collection


def tracked_tag_totals(stream: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One running row of counts: per stance term, tokens containing ``#term``."""
    tokens = stream.select(F.explode(space_tokens(F.col("text"))).alias("token")).where(F.col("token").contains("#"))
    terms = lexicon.stance_terms()
    return tokens.agg(*[F.count_if(F.col("token").contains("#" + t)).alias(f"c{i}") for i, t in enumerate(terms)])


def totals_as_rows(totals: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Turn the one-row running totals into ``label, value`` rows."""
    terms = lexicon.stance_terms()
    pairs = F.array(*[F.struct(F.lit("#" + t).alias("label"), F.col(f"c{i}").cast("bigint").alias("value"))
                      for i, t in enumerate(terms)])
    return totals.select(F.inline(pairs))


def start_tracked_tag_counts(stream: DataFrame, lexicon: Lexicon, store: str, name: str, checkpoint: str):
    """Keep the totals in the state store and overwrite collection ``name`` with them after each batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_collection(totals_as_rows(batch, lexicon), store, name, mode="overwrite")

    return (tracked_tag_totals(stream, lexicon).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint).foreachBatch(publish).start())
