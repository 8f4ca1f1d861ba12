"""Properties: results do not depend on partitioning; tokenisers agree with Python's string rules."""

import os
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from postlens.functions.text import space_tokens, word_tokens
from postlens.lexicon import Lexicon
from postlens.operators import aggregates as A
from postlens.operators import ranking as R
from postlens.operators.posts import current_posts
from postlens.operators.reports import stance_hourly
from postlens.sources.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    lexicon = Lexicon.from_table(t.lexicon)
    one, many = t.posts.coalesce(1), t.posts.repartition(7)
    for build in (A.hashtag_counts, A.hourly_counts, A.location_token_counts,
                  lambda p: A.stance_post_counts(p, lexicon), lambda p: stance_hourly(p, lexicon),
                  lambda p: R.top_users_by_followers(p, 50),
                  lambda p: current_posts(p, t.fetch_pages).select("id", "page_id", "retweetCount")):
        assert rows(build(one)) == rows(build(many))


# Letters, digits, marks, separators, punctuation and white space that split differently
# across engines if handled carelessly.
ALPHABET = list("aZé_9#.,-'") + ["İ", "Σ", "²", "Ⅷ", "́", " ", " ", "\t",
                                  "\n", "\x1f", "　", "カ", "\U0001F30D", " "]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=8))
def test_tokenisers_follow_python_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select(word_tokens(F.col("text")).alias("w"), space_tokens(F.col("text")).alias("s")).collect()
    for text, row in zip(texts, got):
        assert [w for w in row.w if w] == [w for w in re.split(r"\W+", text.lower()) if w]
        assert row.s == text.lower().split()
