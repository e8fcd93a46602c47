"""Accuracy of trained weights on labelled posts, overall and on a held-out fifth.

Trained rows are turned back into scoring models and scored with the same
scorer as the stored models, so accuracy is measured on the exact decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.operators.classify import score_texts
from cellpulse.plans.training import majority_labels
from cellpulse.sources.models import SentimentModel, TopicModel


def topic_model_from_rows(model: DataFrame, topic_labels: DataFrame) -> TopicModel:
    """A scoring model from (label, term, weight) rows whose null-term rows hold the biases."""
    ids = {r.label: r.label_id for r in topic_labels.select("label_id", "label").collect()}
    bias = {r.label: float(r.weight) for r in model.filter(F.col("term").isNull()).collect()}
    label_rows = sorted((ids[n], n, bias.get(n, 0.0)) for n in ids)
    spark = model.sparkSession
    lab = spark.createDataFrame(label_rows, "label_id int, label string, bias double")
    terms = (model.filter(F.col("term").isNotNull()).join(lab, "label")
             .select("term", "label_id", "label", "weight", "bias"))
    return TopicModel(labels=lab, terms=terms, label_rows=label_rows, n_terms=None)


def sentiment_model_from_weights(weights: DataFrame, stored: SentimentModel) -> SentimentModel:
    terms = stored.terms.select("term", "position", "idf").join(weights.select("term", "weight"), "term")
    return SentimentModel(terms=terms, n_docs=stored.n_docs, n_terms=stored.n_terms)


def _accuracy(scored: DataFrame, predicted: str) -> float:
    r = scored.agg(F.avg((F.col(predicted) == F.col("label")).cast("double")).alias("acc")).first()
    return float(r.acc or 0.0)


def sentiment_accuracy(posts: DataFrame, post_labels: DataFrame, model: SentimentModel,
                       only_held_out: bool = False) -> float:
    """Share of positive/negative labelled posts whose decision matches the label."""
    labels = majority_labels(post_labels, "sentiment", posts).filter(F.col("label").isin("positive", "negative"))
    lab = posts.select("post_id", "text").join(labels, "post_id")
    if only_held_out:
        lab = lab.filter(F.col("post_id") % 5 == 0)
    scored = score_texts(lab, ["post_id"], "text", sentiment=model)
    return _accuracy(scored.withColumn("sentiment", F.coalesce("sentiment", F.lit("negative"))), "sentiment")


def topic_accuracy(posts: DataFrame, post_labels: DataFrame, model: TopicModel,
                   only_held_out: bool = False) -> float:
    """Share of labelled posts (with a label of the model) whose best topic matches the label."""
    names = [n for _, n, _ in model.label_rows]
    labels = majority_labels(post_labels, "topic", posts).filter(F.col("label").isin(names))
    lab = posts.select("post_id", "text").join(labels, "post_id")
    if only_held_out:
        lab = lab.filter(F.col("post_id") % 5 == 0)
    return _accuracy(score_texts(lab, ["post_id"], "text", topic=model), "topic")
