"""Held-out accuracy of the stance model and rank error of the follower quantiles."""

import os
from collections import Counter

from pyspark.sql import functions as F

from postlens.lexicon import Lexicon
from postlens.operators.approx import FOLLOWER_QUANTILES, approx_follower_quantiles
from postlens.operators.classifier import holdout_accuracy, labelled_posts, predict_stance, train_stance_model
from postlens.operators.posts import current_posts
from postlens.sources.tables import Tables


def test_stance_model_beats_the_majority_label(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    current = current_posts(t.posts, t.fetch_pages)
    lexicon = Lexicon.from_table(t.lexicon)
    labels = Counter(r.stance for r in labelled_posts(current, lexicon).where("stance is not null").collect())
    majority = max(labels.values()) / sum(labels.values())
    assert holdout_accuracy(current, lexicon) > majority


def test_predictions_cover_exactly_the_untagged_posts(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    current = current_posts(t.posts, t.fetch_pages)
    lexicon = Lexicon.from_table(t.lexicon)
    model = train_stance_model(current, lexicon)
    predicted = predict_stance(model, current, lexicon)
    untagged = labelled_posts(current, lexicon).where("n_labels = 0").select("id")
    assert predicted.select("id").exceptAll(untagged).count() == 0
    assert untagged.exceptAll(predicted.select("id")).count() == 0
    assert {r.predicted for r in predicted.select("predicted").distinct().collect()} <= set(lexicon.stance_labels())


def test_follower_quantiles_rank_within_one_percent(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    current = current_posts(t.posts, t.fetch_pages)
    order = F.struct("id", "page_id")
    users = current.where("user.id is not null").groupBy("lang", F.col("user.id").alias("uid")).agg(
        F.max_by("user.followersCount", order).alias("f"))
    per_lang = {}
    for r in users.collect():
        if r.f is not None:
            per_lang.setdefault(r.lang, []).append(r.f)
    got = {(r.lang, r.q): r.followers for r in approx_follower_quantiles(current).collect()}
    for lang, values in per_lang.items():
        values.sort()
        n = len(values)
        for q in FOLLOWER_QUANTILES:
            value = got[(lang, q)]
            low = sum(v < value for v in values)
            high = sum(v <= value for v in values)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1, (lang, q)


def test_end_to_end_classification_scores_only_untagged_posts(spark, data_root):
    from postlens.operators.classifier import classify_untagged_posts
    t = Tables(spark, os.path.join(data_root, "odd"))
    current = current_posts(t.posts, t.fetch_pages)
    lexicon = Lexicon.from_table(t.lexicon)
    predicted = classify_untagged_posts(current, lexicon)
    untagged = labelled_posts(current, lexicon).where("n_labels = 0").select("id")
    assert predicted.count() == untagged.count()
    assert predicted.select("id").exceptAll(untagged).count() == 0
    assert predicted.where("probability < 0 or probability > 1").count() == 0
