"""Runnable jobs: each reads the tables in a data folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``. Jobs that persist results write below the
session's checkpoint folder (see ``cellpulse.session.work_dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.geo import has_location, in_box, is_located
from cellpulse.functions.time import utc_instant
from cellpulse.operators import buffers, classify, filters, textfeatures, windows
from cellpulse.plans import feed
from cellpulse.session import stored, work_dir
from cellpulse.sinks import folder, messages
from cellpulse.sinks.console import print_report
from cellpulse.sources import models as model_src
from cellpulse.sources import rules as rule_src
from cellpulse.sources import statuses as st

# Instant used by the expiry and state-table jobs when none is given.
DEFAULT_AT = "2026-03-15 20:00:00"
# Buffer cap of the hot-cell guard.
DEFAULT_CAP = 20
# What jobs read that need no text.
PLACES = ["post_id", "ts", "lat", "lng"]


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def posts(spark: SparkSession, data_dir: str, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Each stored post once; only ``columns`` are read, and only posts that meet ``where``."""
    columns = columns or st.POST_COLUMNS
    extra = [c for c in columns if c not in st.POST_COLUMNS]
    return st.read_posts(spark, _table(data_dir, "statuses"), extra=extra, columns=columns, where=where)


def cells(spark: SparkSession, data_dir: str, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Located posts with their cell. Replays collapse in a map-side partial aggregation before any
    shuffle by cell, so even a post replayed into a large share of the table never fills one task."""
    located = is_located() if where is None else is_located() & where
    return filters.with_cell(posts(spark, data_dir, columns, located))


def models(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> feed.Models:
    """Load and validate both models from ``models_dir`` (default: the data folder)."""
    return feed.load_models(spark, feed.ModelPaths.in_folder((models_dir or data_dir).rstrip("/")))


def topic_model(spark: SparkSession, data_dir: str):
    """The topic model alone, from its three tables."""
    paths = feed.ModelPaths.in_folder(data_dir.rstrip("/"))
    return feed.load_topic_model(spark, paths.topic_labels, paths.topic_features, paths.topic_weights)


def sentiment_model(spark: SparkSession, data_dir: str):
    """The sentiment model alone, from its two tables."""
    paths = feed.ModelPaths.in_folder(data_dir.rstrip("/"))
    return feed.load_sentiment_model(spark, paths.sentiment_extractor, paths.sentiment_classifier)


def active_keywords(spark: SparkSession, data_dir: str) -> list[list[str]]:
    """Words of every keyword of the active track rules (a small, bounded list)."""
    rules = rule_src.read_track_rules(spark, _table(data_dir, "track_rules"))
    kws = rule_src.rule_keywords(rules).select("words").distinct()
    rows = kws.collect()
    return sorted(list(r.words) for r in rows)


# Sources and projections

def read_posts(spark, data_dir):
    return posts(spark, data_dir)


def dedupe_statuses(spark, data_dir):
    out = work_dir(spark, "dedupe_statuses")
    st.write_deduplicated(st.read_statuses(spark, _table(data_dir, "statuses")), out)
    return spark.read.schema(st.STATUSES_SCHEMA).parquet(out)


def filter_keywords(spark, data_dir):
    return filters.filter_keywords(posts(spark, data_dir), active_keywords(spark, data_dir))


def filter_bbox(spark, data_dir):
    return posts(spark, data_dir, where=in_box(*filters.WORLD_BOX))


def geotagged_posts(spark, data_dir):
    return posts(spark, data_dir, where=has_location())


def assign_cell(spark, data_dir):
    return filters.assign_cell(posts(spark, data_dir, PLACES, has_location()))


# Windows

def window_posts(spark, data_dir):
    return windows.window_posts(cells(spark, data_dir))


def window_cell_count(spark, data_dir):
    return windows.window_cell_count(posts(spark, data_dir, PLACES))


def window_deliveries(spark, data_dir):
    return windows.window_deliveries(cells(spark, data_dir))


def window_cell_sizes(spark, data_dir):
    return windows.window_cell_sizes(cells(spark, data_dir, PLACES))


def live_cell_count(spark, data_dir):
    return windows.live_cell_count(cells(spark, data_dir, PLACES))


def console_report(spark, data_dir):
    """Print the report, each window's header before its lines, and return its rows."""
    lines = stored(windows.console_lines(stored(posts(spark, data_dir, PLACES), "report-posts")), "report-lines")
    print_report(lines)
    return lines


# Cell buffers

def cell_buffer(spark, data_dir):
    return buffers.cell_buffer(cells(spark, data_dir))


def expire_posts(spark, data_dir, at: str = DEFAULT_AT):
    return buffers.expire_posts(cells(spark, data_dir, PLACES, buffers.may_be_live(at)), at)


def cell_tombstones(spark, data_dir):
    return buffers.cell_tombstones(cells(spark, data_dir, PLACES))


def cell_centroid(spark, data_dir):
    return buffers.cell_centroid(cells(spark, data_dir, PLACES))


def cell_text(spark, data_dir):
    return buffers.cell_text(cells(spark, data_dir))


def cell_summaries(spark, data_dir):
    return buffers.cell_summaries(cells(spark, data_dir))


def drop_origin_cells(spark, data_dir):
    return buffers.drop_origin_cells(buffers.cell_summaries(cells(spark, data_dir)))


def max_buffer_per_cell(spark, data_dir):
    return buffers.max_buffer_per_cell(cells(spark, data_dir))


def capped_cell_buffer(spark, data_dir, k: int = DEFAULT_CAP):
    return buffers.capped_cell_buffer(cells(spark, data_dir), k)


def last_summary_per_slide(spark, data_dir):
    return buffers.last_summary_per_slide(buffers.cell_summaries(cells(spark, data_dir)))


def cell_activity_runs(spark, data_dir):
    return buffers.cell_activity_runs(cells(spark, data_dir, PLACES))


# Text features and classifiers

def load_topic_model(spark, data_dir):
    return topic_model(spark, data_dir).terms


def load_sentiment_model(spark, data_dir):
    return sentiment_model(spark, data_dir).terms


def bag_of_words(spark, data_dir):
    return textfeatures.bag_of_words(posts(spark, data_dir))


def bigram_terms(spark, data_dir):
    return textfeatures.bigram_terms(posts(spark, data_dir))


def tfidf_features(spark, data_dir):
    return textfeatures.tfidf_features(posts(spark, data_dir), sentiment_model(spark, data_dir))


def topic_scores(spark, data_dir):
    return classify.topic_scores(posts(spark, data_dir), topic_model(spark, data_dir))


def classify_topic(spark, data_dir):
    return classify.classify_topic(posts(spark, data_dir), topic_model(spark, data_dir))


def sentiment_decision(spark, data_dir):
    return classify.sentiment_decision(posts(spark, data_dir), sentiment_model(spark, data_dir))


def classify_sentiment(spark, data_dir):
    return classify.classify_sentiment(posts(spark, data_dir), sentiment_model(spark, data_dir))


def classify_cells(spark, data_dir):
    m = models(spark, data_dir)
    return feed.classified_summaries(cells(spark, data_dir), m)


# The feed

def _feed_job(spark, data_dir, name: str, keywords, box, delivery: str, models_dir, output, batch_id, client_factory):
    m = models(spark, data_dir, models_dir)
    output = output or work_dir(spark, name)
    feed.write_feed(posts(spark, data_dir), m, output, batch_id, keywords, box, delivery, client_factory=client_factory)
    return folder.read_feed(spark, output)


def cell_feed(spark, data_dir, keywords=None, box=None, models_dir=None, output=None, batch_id: int = 0, client_factory=None):
    """The whole job with each post delivered once; messages land in a channel-partitioned folder.

    ``keywords`` (word lists, see ``active_keywords``) and ``box`` ([west, south, east, north])
    filter the posts; ``models_dir`` holds the five model tables (default: the data folder). ``output`` is a folder
    to go on with, where the posts become batch ``batch_id``: a run that stopped is repeated under its number, and a
    batch that is there already is not written or sent again. ``client_factory`` also sends the messages,
    see ``sinks.folder.write_feed_batch``.
    """
    return _feed_job(spark, data_dir, "cell_feed", keywords, box, "once", models_dir, output, batch_id, client_factory)


def cell_feed_windowed(spark, data_dir, keywords=None, box=None, models_dir=None, output=None, batch_id: int = 0,
                       client_factory=None):
    """The whole job under repeated delivery of every windowed copy of a post; parameters as in ``cell_feed``."""
    return _feed_job(spark, data_dir, "cell_feed_windowed", keywords, box, "windowed", models_dir, output, batch_id, client_factory)


def summary_messages(spark, data_dir):
    m = models(spark, data_dir)
    classified = feed.classified_summaries(cells(spark, data_dir), m)
    return messages.summary_messages(buffers.drop_origin_cells(classified))


def point_messages(spark, data_dir):
    return messages.point_messages(cells(spark, data_dir, PLACES)).select("post_id", "ts", "payload")


def publish_messages(spark, data_dir):
    """Write the feed as one batch, retry the same batch, and read the sink back."""
    output = work_dir(spark, "publish_messages")
    cell_feed(spark, data_dir, output=output)
    return cell_feed(spark, data_dir, output=output)


def feed_volume_hourly(spark, data_dir):
    return feed.feed_volume_hourly(posts(spark, data_dir), models(spark, data_dir))


# State table

def upsert_cell_state(spark, data_dir, at: str = DEFAULT_AT, table: str | None = None):
    """Summaries up to ``at`` merged into the live-cell table one UTC day at a time.

    ``table`` names a stored table to go on with; without it, a new one is made. Days that it has are skipped.
    """
    from cellpulse.sinks import state
    summ = buffers.cell_summaries(cells(spark, data_dir)).filter(F.col("ts") <= utc_instant(at))
    return state.merge_days(stored(summ, "cell-summaries"), table or work_dir(spark, "upsert_cell_state"))


def approx_buffer_size_quantiles(spark, data_dir):
    from cellpulse.operators.arrival import buffer_size_quantiles
    return buffer_size_quantiles(buffers.buffer_sizes(cells(spark, data_dir, PLACES)))


# Raw feed ingest

def _feed(spark, data_dir):
    from cellpulse.sources import feed as feed_src
    return feed_src.read_status_feed(spark, _table(data_dir, "status_feed"))


def ingest_status_feed(spark, data_dir, table: str | None = None):
    """Add the raw records' posts to a stored table, with its quarantine and offsets, and return the table's posts.

    ``table`` names the folder of a table to go on with; without it, a new one is made.
    """
    from cellpulse.sources import ingest
    table = table or work_dir(spark, "ingest_status_feed")
    ingest.ingest_new(_feed(spark, data_dir), table)
    return ingest.stored_posts(spark, table)


def feed_quarantine(spark, data_dir):
    from cellpulse.sources import feed as feed_src
    out = work_dir(spark, "feed_quarantine")
    feed_src.quarantine(_feed(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def apply_delete_notices(spark, data_dir):
    """Merge the delete notices into the stored post table, twice; the second merge changes nothing."""
    from cellpulse.sources import feed as feed_src
    out = work_dir(spark, "apply_delete_notices")
    raw = _feed(spark, data_dir)
    feed_src.ingest_posts(raw).write.mode("overwrite").parquet(f"{out}/v=0")
    deletes = feed_src.delete_ids(raw)
    current = spark.read.parquet(f"{out}/v=0")
    for version in (1, 2):
        feed_src.apply_deletes(current, deletes).write.mode("overwrite").parquet(f"{out}/v={version}")
        current = spark.read.parquet(f"{out}/v={version}")
    return current


def post_table_versions(spark, data_dir, table: str | None = None):
    """Keep the ingested posts in a table with a version per arrival day, and tell what each version changed.

    ``table`` names a stored table to go on with; days that it has are skipped.
    """
    from cellpulse.plans import versions
    table = table or work_dir(spark, "post_table_versions")
    versions.commit_days(_feed(spark, data_dir), table)
    return versions.post_changes(spark, table)


def retract_deleted_posts(spark, data_dir, table: str | None = None):
    """Correct the stored summaries of the ingested posts after delete notices, and return the corrections.

    ``table`` names the stored summaries to correct; without it, they are made first.
    """
    from cellpulse.plans import corrections
    from cellpulse.sources import feed as feed_src
    m = models(spark, data_dir)
    table = table or work_dir(spark, "retract_deleted_posts")
    raw = _feed(spark, data_dir)
    located = stored(filters.located_cells(feed_src.ingest_posts(raw)), "ingested-cells")
    corrections.store_summaries(feed.classified_summaries(located, m), table)
    found = stored(corrections.summary_corrections(located, feed_src.delete_ids(raw), m), "corrections")
    corrections.merge_corrections(found, table, 1)
    return found


def feed_offset_audit(spark, data_dir):
    from cellpulse.sources import feed as feed_src
    return feed_src.offset_audit(_feed(spark, data_dir))


# Stored stream hygiene

def validate_statuses(spark, data_dir):
    """Flag posts with issues and write them to a quarantine table."""
    out = work_dir(spark, "validate_statuses")
    filters.validate_posts(posts(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def late_statuses(spark, data_dir):
    from cellpulse.operators import arrival
    s = st.read_statuses(spark, _table(data_dir, "statuses")).select("post_id", "created_at", "received_at").distinct()
    return arrival.late_statuses(s)


def arrival_delay_quantiles(spark, data_dir):
    from cellpulse.operators import arrival
    s = st.read_statuses(spark, _table(data_dir, "statuses")).select("post_id", "created_at", "received_at").distinct()
    return arrival.arrival_delay_quantiles(s)


# Subscriptions and hashtags

def _track_rules(spark, data_dir):
    return rule_src.read_track_rules(spark, _table(data_dir, "track_rules"))


def rule_matches(spark, data_dir):
    from cellpulse.operators import rules
    return rules.rule_matches(cells(spark, data_dir), _track_rules(spark, data_dir)).select("rule_id", "post_id", "ts")


def rule_window_counts(spark, data_dir):
    from cellpulse.operators import rules
    return rules.rule_window_counts(rules.rule_matches(cells(spark, data_dir), _track_rules(spark, data_dir)))


def rule_cell_feed(spark, data_dir, output: str | None = None, batch_id: int = 0):
    """The classified cell summaries of every active subscription, in a folder with a part for each rule.

    ``output`` and ``batch_id`` work as in ``cell_feed``. Read one rule's part with a filter on rule_id.
    """
    m = models(spark, data_dir)
    output = output or work_dir(spark, "rule_cell_feed")
    summaries = feed.rule_summaries(cells(spark, data_dir), _track_rules(spark, data_dir), m)
    folder.append_batch(summaries.repartitionByRange("rule_id", "ts"), output, batch_id, ["rule_id"])
    return folder.read_committed(spark, output, feed.RULE_FEED_SCHEMA).drop("batch_id").select(*summaries.columns)


def _tagged_posts(spark, data_dir):
    return posts(spark, data_dir, ["post_id", "ts", "text"], F.col("text").contains("#"))


def popular_hashtags(spark, data_dir):
    from cellpulse.operators import hashtags
    return hashtags.popular_hashtags(_tagged_posts(spark, data_dir))


def approx_popular_hashtags(spark, data_dir):
    from cellpulse.operators import hashtags
    return hashtags.approx_popular_hashtags(_tagged_posts(spark, data_dir))


# Cell activity

def _cells_with_user(spark, data_dir):
    return cells(spark, data_dir, [*PLACES, "user_id"])


def cell_daily_activity(spark, data_dir):
    from cellpulse.operators import activity
    return activity.cell_daily_activity(_cells_with_user(spark, data_dir))


def approx_distinct_users_per_cell(spark, data_dir):
    from cellpulse.operators import activity
    return activity.approx_distinct_users_per_cell(_cells_with_user(spark, data_dir))


def top_cells_per_day(spark, data_dir):
    from cellpulse.operators import activity
    return activity.top_cells_per_day(cells(spark, data_dir, PLACES))


def coarse_cell_counts(spark, data_dir):
    from cellpulse.operators import activity
    return activity.coarse_cell_counts(posts(spark, data_dir, PLACES, is_located()))


def cell_topic_mix(spark, data_dir):
    from cellpulse.operators import activity
    m = topic_model(spark, data_dir)
    c = cells(spark, data_dir)
    return activity.cell_topic_mix(classify.score_keys(c, ["post_id"], "text", ["ts", "cell_lat", "cell_lng"],
                                                       topic=m))


def cell_sentiment_hourly(spark, data_dir):
    from cellpulse.operators import activity
    m = sentiment_model(spark, data_dir)
    c = cells(spark, data_dir)
    return activity.cell_sentiment_hourly(classify.score_keys(c, ["post_id"], "text", ["ts", "cell_lat", "cell_lng"],
                                                              sentiment=m))


def hotspot_components(spark, data_dir):
    from cellpulse.operators import hotspots
    return hotspots.hotspot_components(cells(spark, data_dir, PLACES))


def crowd_cells(spark, data_dir, columns: list[str]) -> DataFrame:
    """Located posts of the stored stream and of the crowd app, with their cell."""
    parts = [st.read_posts(spark, _table(data_dir, name), extra=["user_id"], columns=columns, where=is_located())
             for name in ("statuses", "crowd_posts")]
    return filters.with_cell(parts[0].unionByName(parts[1]))


def crowd_events(spark, data_dir):
    """One row per crowd: where and when it began and ended, its size, and what it was about."""
    from cellpulse.operators import events
    m = models(spark, data_dir)
    return events.crowd_events(crowd_cells(spark, data_dir, ["post_id", "ts", "lat", "lng", "text", "user_id"]), m.topic, m.sentiment)


def hotspot_tracks(spark, data_dir):
    """Hotspots followed from slide to slide, to see crowds move between neighbouring cells."""
    from cellpulse.operators import hotspots
    return hotspots.hotspot_tracks(crowd_cells(spark, data_dir, PLACES))


# Labelled posts, evaluation and training

def enrich_posts(spark, data_dir):
    """Every post with its own topic and sentiment, written as a table."""
    m = models(spark, data_dir)
    out = work_dir(spark, "enrich_posts")
    classify.label_posts(posts(spark, data_dir), m.topic, m.sentiment).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _post_labels(spark, data_dir):
    return spark.read.parquet(_table(data_dir, "post_labels"))


def evaluate_sentiment_model(spark, data_dir):
    from cellpulse.plans import training
    return training.evaluate_sentiment(posts(spark, data_dir), _post_labels(spark, data_dir),
                                       sentiment_model(spark, data_dir))


def topic_confusion_matrix(spark, data_dir):
    from cellpulse.plans import training
    return training.topic_confusion(posts(spark, data_dir), _post_labels(spark, data_dir),
                                    topic_model(spark, data_dir))


def fit_tfidf_idf(spark, data_dir):
    """Bigram document frequencies and idf; also written in the extractor layout."""
    from cellpulse.plans import training
    idf, n_docs = training.fit_idf(posts(spark, data_dir))
    out = work_dir(spark, "fit_tfidf_idf")
    idf.write.mode("overwrite").parquet(f"{out}/terms")
    terms = spark.read.parquet(f"{out}/terms")
    training.extractor_layout(terms, n_docs).write.mode("overwrite").parquet(f"{out}/sentiment_extractor")
    return terms


def train_sentiment_model(spark, data_dir):
    """New sentiment weights over the extractor's terms, written in the classifier layout."""
    from cellpulse.plans import training
    m = sentiment_model(spark, data_dir)
    w = training.train_sentiment(posts(spark, data_dir), _post_labels(spark, data_dir), m)
    out = work_dir(spark, "train_sentiment_model")
    w.write.mode("overwrite").parquet(f"{out}/weights")
    w = spark.read.parquet(f"{out}/weights")
    training.classifier_layout(w).write.mode("overwrite").parquet(f"{out}/sentiment_classifier")
    return w.select("term", "weight")


def update_sentiment_model(spark, data_dir):
    """The stored sentiment weights improved with the hand labels, also written in the classifier layout."""
    from cellpulse.plans import learning, training
    m = sentiment_model(spark, data_dir)
    weights = learning.update_sentiment(posts(spark, data_dir, ["post_id", "text"]), _post_labels(spark, data_dir), m)
    training.classifier_layout(weights).write.parquet(f"{work_dir(spark, 'update_sentiment_model')}/sentiment_classifier")
    return weights.select("term", "weight")


def train_topic_model(spark, data_dir):
    """New topic weights and biases, written in the three topic-table layouts."""
    from cellpulse.plans import training
    labels = spark.read.schema(model_src.TOPIC_LABELS_SCHEMA).parquet(_table(data_dir, "topic_labels"))
    model = training.train_topic(posts(spark, data_dir), _post_labels(spark, data_dir), labels)
    out = work_dir(spark, "train_topic_model")
    model.write.mode("overwrite").parquet(f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    training.write_topic_layouts(model, labels, out)
    return model


def cell_hourly_rollup(spark, data_dir):
    """Hourly per-cell rollup of the classified summary feed, for dashboards."""
    from cellpulse.operators import activity
    return activity.cell_hourly_rollup(feed.classified_summaries(cells(spark, data_dir), models(spark, data_dir)))
