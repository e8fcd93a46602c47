"""Broken model tables are refused before any post is read; stored weights learn from new labels."""

import pytest
from pyspark.sql import functions as F

from cellpulse import jobs
from cellpulse.plans import learning
from cellpulse.sources import models

LABELS = [(0, "news", 0.0), (1, "sport", 0.5)]
FEATURES = [(1, "game"), (2, "goal"), (3, "unused")]
WEIGHTS = [(1, 0, 1.0), (1, 1, 2.0), (2, 1, 3.0), (9, 0, 4.0)]


def load(spark, folder, labels=LABELS, features=FEATURES, weights=WEIGHTS):
    paths = []
    for name, rows, schema in (("l", labels, models.TOPIC_LABELS_SCHEMA), ("f", features, models.TOPIC_FEATURES_SCHEMA), ("w", weights, models.TOPIC_WEIGHTS_SCHEMA)):
        paths.append(f"{folder}/{name}")
        spark.createDataFrame(rows, schema).write.parquet(paths[-1])
    return models.load_topic_model(spark, *paths)


def test_topic_weights_of_known_terms_are_combined(spark, tmp_path):
    model = load(spark, tmp_path, features=[*FEATURES, FEATURES[0]], weights=[*WEIGHTS, WEIGHTS[0]])
    assert sorted(map(tuple, model.terms.collect())) == [("game", 0, "news", 1.0, 0.0), ("game", 1, "sport", 2.0, 0.5), ("goal", 1, "sport", 3.0, 0.5)]
    assert model.label_rows == LABELS and model.n_terms == 3


@pytest.mark.parametrize("broken, message", [
    ({"weights": [*WEIGHTS, (2, 7, 1.0)]}, "label 7"), ({"features": [*FEATURES, (4, "game")]}, "two feature ids"),
    ({"labels": [*LABELS, (1, "other", 0.0)]}, "repeat"), ({"labels": []}, "no labels"), ({"labels": [(0, None, 0.0)]}, "null"),
    ({"features": [(None, "game")]}, "null"), ({"features": [(1, None)]}, "null"), ({"weights": [(1, 0, None)]}, "null")])
def test_broken_topic_models_are_refused(spark, tmp_path, broken, message):
    with pytest.raises(models.ModelError, match=message):
        load(spark, tmp_path, **broken)


def test_updated_weights_fit_the_labels_better(spark, sf_small):
    path = sf_small.replace("sf0.001", "sf0.01")
    model, posts, labels = jobs.sentiment_model(spark, path), jobs.posts(spark, path, ["post_id", "text"]), jobs._post_labels(spark, path)
    features = learning.training_features(posts, labels, model).cache()
    truth = learning.majority_labels(labels, "sentiment", posts).filter("label IN ('positive', 'negative')").cache()

    def loss_and_right(weights, held_out=False):
        scores = features.join(weights.select("position", "weight"), "position").groupBy("post_id").agg(F.sum(F.expr("value * weight")).alias("score"))
        judged = truth.where("post_id % 5 = 0" if held_out else "true").join(scores, "post_id", "left").fillna(0.0, ["score"])
        return judged.selectExpr("avg(greatest(0, 1 - IF(label = 'positive', score, -score)))", "avg(int((score > 0) = (label = 'positive')))").first()

    old, new = model.terms, jobs.update_sentiment_model(spark, path).join(model.terms.select("term", "position"), "term")
    assert loss_and_right(new)[0] <= 0.8 * loss_and_right(old)[0] and loss_and_right(new)[1] >= loss_and_right(old)[1]
    partly = learning.update_sentiment(posts.where("post_id % 5 <> 0"), labels, model)
    assert loss_and_right(partly, True)[1] >= loss_and_right(old, True)[1] - 0.03
    same = new.join(features.select("position").distinct(), "position", "left_anti").join(old.select("position", F.col("weight").alias("stored")), "position")
    assert same.count() > 0 and same.where("weight <> stored").isEmpty()
    assert learning.update_sentiment(posts, labels.limit(0), model).join(old, ["position", "weight"]).count() == model.n_terms
