"""Stance classification for posts that carry no lexicon term.

Posts whose word tokens match exactly one stance label are the training
set; the lexicon terms themselves are removed from the features, so the
model learns the vocabulary around them. A Spark ML pipeline (hashed term
frequencies, IDF weighting, multinomial naive Bayes) trains and scores on
the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, StringIndexer, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import word_tokens
from postlens.lexicon import Lexicon
from postlens.operators.posts import stance_flags
from postlens.session import checkpoint_root


def labelled_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``id, features_tokens, stance``: stance is the single matching label, else null.

    Posts matching two labels are ambiguous and get no training label.
    """
    tokens = F.col("__words")
    flags = stance_flags(lexicon, tokens)
    labels = F.array_compact(F.array(*[F.when(c, F.lit(label)) for label, c in flags.items()]))
    terms = F.array(*[F.lit(t) for t in lexicon.stance_terms()])
    features = F.array_except(F.array_remove(tokens, ""), terms)
    return posts.where(F.col("text").isNotNull()).withColumn("__words", word_tokens(F.col("text"))).select(
        "id", features.alias("words"), labels.alias("labels")
    ).select("id", "words", F.size("labels").alias("n_labels"),
             F.when(F.size("labels") == 1, F.col("labels")[0]).alias("stance"))


def stance_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    """Label index, hashed term frequencies, IDF weights and multinomial naive Bayes."""
    return Pipeline(stages=[
        StringIndexer(inputCol="stance", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def train_stance_model(posts: DataFrame, lexicon: Lexicon, **kwargs) -> PipelineModel:
    """Fit the pipeline on posts with exactly one stance label.

    The fit passes over the training rows several times (label index, IDF,
    naive Bayes), so they are persisted for the duration of the fit.
    """
    training = labelled_posts(posts, lexicon).where(F.col("stance").isNotNull()).select("id", "words", "stance")
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return stance_pipeline(**kwargs).fit(training)
    finally:
        training.unpersist()


def predict_stance(model: PipelineModel, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``id, predicted, probability``: the model's stance for posts with no lexicon term."""
    unlabelled = labelled_posts(posts, lexicon).where(F.col("n_labels") == 0)
    indexer = model.stages[0]
    # The label indexer only applies to training rows; score with the feature and model stages.
    scored = PipelineModel(model.stages[1:]).transform(unlabelled)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(scored).select(
        "id", "predicted", F.array_max(vector_to_array(F.col("probability"))).alias("probability"))


def holdout_accuracy(posts: DataFrame, lexicon: Lexicon, test_fraction: float = 0.2, seed: int = 7) -> float:
    """Accuracy on a held-out share of the lexicon-labelled posts."""
    data = labelled_posts(posts, lexicon).where(F.col("stance").isNotNull())
    train, test = data.randomSplit([1.0 - test_fraction, test_fraction], seed)
    model = stance_pipeline().fit(train)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    return evaluator.evaluate(model.transform(test))


def classify_untagged_posts(posts: DataFrame, lexicon: Lexicon, **kwargs) -> DataFrame:
    """Train on the posts with one stance label and predict the posts with none: ``id, predicted, probability``.

    The word features of all posts are computed once and checkpointed to the
    shared checkpoint folder; training (several passes) and scoring both read
    that table instead of recomputing the posts.
    """
    checkpoint_root(posts.sparkSession)
    features = labelled_posts(posts, lexicon).checkpoint(eager=True)
    model = stance_pipeline(**kwargs).fit(features.where(F.col("stance").isNotNull()).select("id", "words", "stance"))
    untagged = features.where(F.col("n_labels") == 0)
    indexer = model.stages[0]
    scored = PipelineModel(model.stages[1:]).transform(untagged)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(scored).select(
        "id", "predicted", F.array_max(vector_to_array(F.col("probability"))).alias("probability"))
