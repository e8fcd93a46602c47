"""The cell feed: posts in, a classified summary feed and a point feed out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.time import utc_hour
from cellpulse.operators import buffers, cellscores, filters, windows
from cellpulse.operators.rules import rule_matches
from cellpulse.session import stored
from cellpulse.sinks import messages
from cellpulse.sources.models import SentimentModel, TopicModel, load_sentiment_model, load_topic_model


RULE_FEED_SCHEMA = ("rule_id long, kind string, ts timestamp, post_id long, cell_lat long, cell_lng long, n long, avg_lat double, "
                    "avg_lng double, text string, topic string, sentiment string, batch_id int, attempt string")


@dataclass
class ModelPaths:
    topic_labels: str
    topic_features: str
    topic_weights: str
    sentiment_extractor: str
    sentiment_classifier: str

    @classmethod
    def in_folder(cls, folder: str) -> "ModelPaths":
        return cls(*(f"{folder}/{n}.parquet" for n in
                     ["topic_labels", "topic_features", "topic_weights", "sentiment_extractor",
                      "sentiment_classifier"]))


@dataclass
class Models:
    topic: TopicModel
    sentiment: SentimentModel


def load_models(spark: SparkSession, paths: ModelPaths) -> Models:
    """Load and validate both models; raises before any post is processed."""
    return Models(topic=load_topic_model(spark, paths.topic_labels, paths.topic_features, paths.topic_weights),
                  sentiment=load_sentiment_model(spark, paths.sentiment_extractor, paths.sentiment_classifier))


def select_posts(posts: DataFrame, keywords: list[list[str]] | None = None, box=None) -> DataFrame:
    """Keyword and area filters, combined with AND, as the stream source applies them."""
    return filters.filter_bbox(filters.filter_keywords(posts, keywords), box)


def inserted_rows(cells: DataFrame, delivery: str = "once") -> DataFrame:
    """Rows to buffer under either delivery mode."""
    if delivery == "once":
        return buffers.once_rows(cells)
    if delivery == "windowed":
        return buffers.windowed_rows(windows.deliver(cells))
    raise ValueError("delivery must be 'once' or 'windowed'")


def scored_buffers(cells: DataFrame, models: Models, delivery: str = "once",
                   bucket_ms: int = buffers.BUCKET_MS) -> DataFrame:
    """Buffered inserts whose elements carry per-post scores."""
    scored = cellscores.score_posts(cells, models.topic, models.sentiment)
    return cellscores.scored_buffers(inserted_rows(scored, delivery), models.sentiment, bucket_ms=bucket_ms)


def classified_summaries(cells: DataFrame, models: Models, delivery: str = "once",
                         bucket_ms: int = buffers.BUCKET_MS) -> DataFrame:
    """Summaries labelled from their combined text, under either delivery mode."""
    return cellscores.classified_from_buffers(scored_buffers(cells, models, delivery, bucket_ms), models.topic)


def rule_summaries(cells: DataFrame, rules: DataFrame, models: Models, bucket_ms: int = buffers.BUCKET_MS) -> DataFrame:
    """The classified summaries of every active subscription, each made from the posts that its rule matches.

    ``cells`` are located posts, ``rules`` the table of track rules. Posts are scored once for all rules. Returns
    rule_id and the summary's columns, without updates centred exactly on (0, 0).
    """
    scored = stored(cellscores.score_posts(cells, models.topic, models.sentiment), "scored-posts")
    matched = rule_matches(scored, rules).select("rule_id", "post_id").join(scored, "post_id")
    by = ["rule_id", *buffers.CELL]
    buffered = cellscores.scored_buffers(buffers.once_rows(matched), models.sentiment, bucket_ms=bucket_ms, by=by)
    return buffers.drop_origin_cells(cellscores.classified_from_buffers(buffered, models.topic, keep=["rule_id"])).select(
        "rule_id", "kind", "ts", "post_id", *buffers.CELL, "n", "avg_lat", "avg_lng", "text", "topic", "sentiment")


def feed_messages(posts: DataFrame, models: Models, keywords=None, box=None, delivery: str = "once",
                  bucket_ms: int = buffers.BUCKET_MS) -> DataFrame:
    """Both feeds for the kept posts: channel, kind, ts, post_id, cell_lat, cell_lng, payload.

    ``posts`` hold each post once. Updates centred exactly on (0, 0)
    are not sent; their points and tombstones are. Under
    ``delivery='windowed'`` every windowed copy of a post is buffered, counted
    and published at its window end. One shuffle places the posts; scoring,
    summaries, tombstones and points then come from a single pass.
    """
    cells = filters.located_cells(select_posts(posts, keywords, box))
    return cellscores.feed_from_buffers(scored_buffers(cells, models, delivery, bucket_ms), models.topic)


def write_feed(posts: DataFrame, models: Models, root: str, batch_id: int = 0, keywords=None, box=None,
               delivery: str = "once", bucket_ms: int = buffers.BUCKET_MS, client_factory=None) -> bool:
    """Compute and write one batch of both feeds to the folder sink (idempotent by batch id)."""
    from cellpulse.sinks import folder
    msgs = feed_messages(posts, models, keywords, box, delivery, bucket_ms)
    return folder.write_feed_batch(msgs, root, batch_id, client_factory)


def feed_volume_hourly(posts: DataFrame, models: Models, bucket_ms: int = buffers.BUCKET_MS) -> DataFrame:
    """Messages and 'tweets' payload bytes per UTC hour, plus the updates the origin guard removed.

    ``posts`` hold each post once. The classified summaries are read
    once: the guard becomes a flag instead of a filter, so sent and
    suppressed updates come from the same pass; points are counted from the
    updates, one per delivered located post.
    """
    classified = classified_summaries(filters.located_cells(posts), models, "once", bucket_ms)
    origin = (F.col("n") > 0) & (F.col("avg_lat") == 0.0) & (F.col("avg_lng") == 0.0)
    upd = F.col("kind") == "update"
    return (classified.groupBy(utc_hour("ts").alias("hour"))
            .agg(F.count(F.when(upd & ~origin, 1)).alias("n_updates"),
                 F.count(F.when(F.col("kind") == "tombstone", 1)).alias("n_tombstones"),
                 F.count(F.when(upd, 1)).alias("n_points"),
                 F.count(F.when(upd & origin, 1)).alias("n_suppressed"),
                 F.coalesce(F.sum(F.when(~origin, F.octet_length(messages.summary_payload()))), F.lit(0))
                 .cast("bigint").alias("tweets_bytes")))
