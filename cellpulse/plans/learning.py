"""Improve the stored sentiment model with new hand labels.

Passive-aggressive learning goes from post to post and moves the weights just far enough that the post is decided as
labelled, with a margin of one, but never further than a limit. Partitions learn on their own, each from the weights
that its posts need, which travel with the posts. Afterwards a term takes the mean of the weights that the partitions with
that term arrived at, and the next round starts from there. No task and no driver holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.text import bigrams, tokens
from cellpulse.plans.training import majority_labels
from cellpulse.session import stored
from cellpulse.sources.models import SentimentModel

ROUNDS = 3
LIMIT = 0.01  # of a step; a noisy label then can't turn many others


def training_features(posts: DataFrame, post_labels: DataFrame, sentiment: SentimentModel) -> DataFrame:
    """(post_id, sign, position, value) of every model term in every post with a majority label: tf x idf, and the label as 1 or -1."""
    labels = majority_labels(post_labels, "sentiment", posts).filter(F.col("label").isin("positive", "negative"))
    sign = F.when(F.col("label") == "positive", 1).otherwise(-1).alias("sign")
    terms = posts.join(labels, "post_id").select("post_id", sign, F.explode(bigrams(tokens("text"))).alias("term"))
    counts = terms.groupBy("post_id", "sign", "term").agg(F.count("*").alias("tf")).join(sentiment.terms, "term")
    return counts.select("post_id", "sign", "position", (F.col("tf") * F.col("idf")).alias("value"))


def learn(batches: Iterator[pa.RecordBatch], limit: float = LIMIT) -> Iterator[pa.RecordBatch]:
    """Go through posts (sign, terms: position, value and weight) once, and give the weights (position, weight) arrived at."""
    weights: dict[int, float] = {}
    for batch in batches:
        for sign, terms in zip(batch.column("sign").to_pylist(), batch.column("terms").to_pylist()):
            score = sum(t["value"] * weights.setdefault(t["position"], t["weight"]) for t in terms)
            size = sum(t["value"] ** 2 for t in terms)
            step = min(limit, max(0.0, 1 - sign * score) / size) if size else 0.0
            for t in terms:
                weights[t["position"]] += step * sign * t["value"]
    yield pa.RecordBatch.from_arrays([pa.array(weights.keys(), pa.int32()), pa.array(weights.values(), pa.float64())], names=["position", "weight"])


def update_sentiment(posts: DataFrame, post_labels: DataFrame, sentiment: SentimentModel, rounds: int = ROUNDS) -> DataFrame:
    """The model's terms with their improved weights: term, position, weight.

    Terms without a labelled post keep their weight exactly, and so do all terms if there are no labels.
    """
    features = stored(training_features(posts, post_labels, sentiment), "sentiment-features")
    old = sentiment.terms.select("term", "position", "weight")
    now = old
    for _ in range(rounds):
        examples = features.join(now.select("position", "weight"), "position").groupBy("post_id", "sign").agg(
            F.sort_array(F.collect_list(F.struct("position", "value", "weight"))).alias("terms"))
        # The order of the posts is fixed, so that a repeated task learns the same.
        ordered = examples.repartition("post_id").sortWithinPartitions(F.xxhash64("post_id"))
        learned = ordered.select("sign", "terms").mapInArrow(learn, "position int, weight double")
        mean = learned.groupBy("position").agg(F.avg("weight").alias("learned"))
        now = stored(now.join(mean, "position", "left").select("term", "position", F.coalesce("learned", "weight").alias("weight")), "sentiment-weights")
    return now
