"""The golden trace: windows, buffers, expiry, labels and payloads, byte for byte."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cellpulse.operators import buffers, filters, windows
from cellpulse.plans import feed
from cellpulse.sources.models import ModelError, load_sentiment_model
from tests import golden


@pytest.fixture(scope="module")
def models(spark):
    folder = tempfile.mkdtemp(prefix="cellpulse-models-")
    golden.write_models(spark, folder)
    return feed.load_models(spark, feed.ModelPaths.in_folder(folder))


@pytest.fixture(scope="module")
def posts(spark):
    return golden.posts_df(spark)


def test_window_counts(posts):
    got = {(r.window_end, r.n_cells, r.n_keys) for r in windows.window_cell_count(posts).collect()}
    want = {(golden.at(e), c, k) for e, c, k in
            [(2000, 1, 1), (4000, 2, 3), (6000, 2, 3), (8000, 2, 2), (10000, 1, 1), (14000, 1, 1), (16000, 1, 1)]}
    assert got == want


@pytest.mark.parametrize("bucket_ms", [6000, 7000, 60000, 3_600_000])
def test_summaries(posts, bucket_ms):
    s = buffers.cell_summaries(filters.located_cells(posts), bucket_ms=bucket_ms)
    got = sorted((r.ts, r.kind, r.cell_lat, r.n, r.avg_lat, r.avg_lng, r.text) for r in s.collect())
    a, o = 377749, 0
    want = sorted([
        (golden.at(0), "update", a, 1, 37.77491, -122.41941, " good game"),
        (golden.at(1000), "update", a, 2, 37.774919999999995, -122.41942, " bad call good game"),
        (golden.at(3000), "update", o, 1, 0.0, 0.0, " null island"),
        (golden.at(5999), "update", a, 3, 37.774930000000005, -122.41942999999999, " the end bad call good game"),
        (golden.at(6000), "update", a, 3, 37.77495, -122.41945, " late goal the end bad call"),
        (golden.at(9000), "tombstone", o, 0, 0.0, 0.0, ""),
        (golden.at(12000), "tombstone", a, 0, 0.0, 0.0, ""),
        (golden.at(12000), "update", a, 1, 37.77499, -122.41949, " new day"),
        (golden.at(18000), "tombstone", a, 0, 0.0, 0.0, ""),
    ])
    assert got == want


def test_feed_payloads(posts, models):
    msgs = feed.feed_messages(posts, models).collect()
    tweets = {(r.ts, r.payload) for r in msgs if r.channel == "tweets"}
    assert (golden.at(0), "377749.0:-1224195.0:37.77491:-122.41941:1\t good game\tsport\tpositive") in tweets
    assert (golden.at(1000), "377749.0:-1224195.0:37.774919999999995:-122.41942:2\t bad call good game\tnews\tnegative") in tweets
    assert (golden.at(6000), "377749.0:-1224195.0:37.77495:-122.41945:3\t late goal the end bad call\tsport\tpositive") in tweets
    assert (golden.at(9000), "0.0:0.0:0.0:0.0:0\t\tnews\tnegative") in tweets
    assert not any(r.post_id == 4 for r in msgs if r.channel == "tweets"), "the origin update is suppressed"
    points = sorted(r.payload for r in msgs if r.channel == "ori_tweets")
    assert len(points) == 6 and "0.0:0.0" in points and "37.77491:-122.41941" in points
    assert len(tweets) == 8


def test_windowed_delivery_counts(posts, models):
    msgs = feed.feed_messages(posts, models, delivery="windowed").collect()
    updates = [r for r in msgs if r.kind == "update" and r.cell_lat == 377749]
    by_end = {}
    for r in updates:
        by_end.setdefault(r.ts, []).append(int(r.payload.split("\t")[0].split(":")[-1]))
    want = {2000: [1, 2], 4000: [3, 4], 6000: [5, 6], 8000: [5, 6], 10000: [5, 6], 14000: [3], 16000: [2]}
    assert {k: sorted(v) for k, v in by_end.items()} == {golden.at(e): v for e, v in want.items()}
    points = [r for r in msgs if r.kind == "point"]
    assert len(points) == 15
    tombs = sorted((r.cell_lat, r.ts) for r in msgs if r.kind == "tombstone")
    assert tombs == [(0, golden.at(14000)), (377749, golden.at(22000))]


def test_same_millisecond_posts(spark):
    # Made-up burst: two posts in one cell and millisecond.
    df = golden.posts_df(spark, [(11, 500, 1.00001, 1.00001, "a"), (10, 500, 1.00002, 1.00002, "b")])
    s = buffers.cell_summaries(filters.located_cells(df)).collect()
    ups = sorted((r.post_id, r.n, r.text) for r in s if r.kind == "update")
    assert ups == [(10, 1, " b"), (11, 2, " a b")]
    assert sum(1 for r in s if r.kind == "tombstone") == 1


def test_broken_sentiment_model_fails_early(spark):
    folder = tempfile.mkdtemp(prefix="cellpulse-badmodel-")
    from cellpulse.sources import models as m
    spark.createDataFrame([(1, ["a b"], [1.0, 2.0], 1)], m.SENTIMENT_EXTRACTOR_SCHEMA).write.parquet(f"{folder}/e.parquet")
    spark.createDataFrame([(1, [1.0])], m.SENTIMENT_CLASSIFIER_SCHEMA).write.parquet(f"{folder}/c.parquet")
    with pytest.raises(ModelError):
        load_sentiment_model(spark, f"{folder}/e.parquet", f"{folder}/c.parquet")
    with pytest.raises(ModelError):
        load_sentiment_model(spark, f"{folder}/missing.parquet", f"{folder}/c.parquet")


class FolderClient:
    """A made-up message client that appends what it is sent to a file per partition."""

    def __init__(self, folder):
        import os
        import uuid
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.tsv")
        self.f = open(self.path, "w")
        self.closed = False

    def publish(self, channel, payload):
        self.f.write(channel + "\x1f" + payload.replace("\n", "\\n") + "\x1e")

    def close(self):
        self.f.close()


def test_publish_through_a_client_per_partition(spark, posts, models):
    import glob
    import os
    from cellpulse.sinks import folder
    sent = tempfile.mkdtemp(prefix="cellpulse-sent-")
    root = tempfile.mkdtemp(prefix="cellpulse-sink-")
    msgs = feed.feed_messages(posts, models).repartition(3)
    assert folder.write_feed_batch(msgs, root, 7, client_factory=lambda: FolderClient(sent))
    assert not folder.write_feed_batch(msgs, root, 7, client_factory=lambda: FolderClient(sent))
    files = glob.glob(os.path.join(sent, "*.tsv"))
    got = sorted(m for f in files for m in open(f).read().split("\x1e") if m)
    want = sorted(r.channel + "\x1f" + r.payload for r in msgs.collect())
    assert got == want
    assert len(files) < len(want)  # one client per partition, not per message
    assert folder.read_feed(spark, root).count() == len(want)


def test_feed_filters_and_model_location(spark, sf_small):
    from cellpulse import jobs
    full = jobs.cell_feed(spark, sf_small)
    boxed = jobs.cell_feed(spark, sf_small, box=[0.0, 0.0, 180.0, 90.0], models_dir=sf_small)
    points = boxed.filter("channel = 'ori_tweets'").select(F.split("payload", ":").alias("p")).collect()
    assert points and all(float(r.p[0]) >= 0 and float(r.p[1]) >= 0 for r in points)
    assert boxed.count() < full.count()
    words = jobs.active_keywords(spark, sf_small)
    keyed = jobs.cell_feed(spark, sf_small, keywords=words)
    assert 0 < keyed.filter("kind = 'point'").count() <= full.filter("kind = 'point'").count()
