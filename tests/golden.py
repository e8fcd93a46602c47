"""The seven-post golden trace and two tiny models, built by the tests.

All rows here are made up for the tests. Times are milliseconds after
2024-01-01 00:00:00 UTC.
"""

import datetime as dt

BASE = dt.datetime(2024, 1, 1)

POSTS = [
    (1, 0, 37.77491, -122.41941, "good game"),
    (2, 1000, 37.77493, -122.41943, "bad call"),
    (3, 2000, None, None, "no geo"),
    (4, 3000, 0.0, 0.0, "null island"),
    (5, 5999, 37.77495, -122.41945, "the end"),
    (6, 6000, 37.77497, -122.41947, "late goal"),
    (7, 12000, 37.77499, -122.41949, "new day"),
]

TOPIC_LABELS = [(0, "news", 0.0), (1, "sport", 0.0)]
TOPIC_FEATURES = [(1, "game"), (2, "goal"), (3, "call"), (4, "day"), (5, "the")]
TOPIC_WEIGHTS = [(1, 1, 2.0), (2, 1, 3.0), (3, 0, 2.0), (4, 0, 1.0), (5, 0, 100.0)]
SENTIMENT_TERMS = ["good game", "bad call", "call good", "late goal"]
SENTIMENT_IDF = [1.0, 1.0, 2.0, 3.0]
SENTIMENT_WEIGHTS = [2.0, -1.0, -1.0, 1.0]


def at(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def posts_df(spark, rows=POSTS):
    return spark.createDataFrame([(p, at(ms), la, ln, t) for p, ms, la, ln, t in rows],
                                 "post_id long, ts timestamp, lat double, lng double, text string")


def write_models(spark, folder: str) -> None:
    from cellpulse.sources import models as m
    spark.createDataFrame(TOPIC_LABELS, m.TOPIC_LABELS_SCHEMA).write.parquet(f"{folder}/topic_labels.parquet")
    spark.createDataFrame(TOPIC_FEATURES, m.TOPIC_FEATURES_SCHEMA).write.parquet(f"{folder}/topic_features.parquet")
    spark.createDataFrame(TOPIC_WEIGHTS, m.TOPIC_WEIGHTS_SCHEMA).write.parquet(f"{folder}/topic_weights.parquet")
    spark.createDataFrame([(1, SENTIMENT_TERMS, SENTIMENT_IDF, 4)], m.SENTIMENT_EXTRACTOR_SCHEMA) \
        .write.parquet(f"{folder}/sentiment_extractor.parquet")
    spark.createDataFrame([(1, SENTIMENT_WEIGHTS)], m.SENTIMENT_CLASSIFIER_SCHEMA) \
        .write.parquet(f"{folder}/sentiment_classifier.parquet")
