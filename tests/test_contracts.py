"""Rounding, keywords as typed, empty feeds, and results that do not depend on session settings."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cellpulse import jobs
from cellpulse.functions.geo import six_decimals
from cellpulse.operators import filters


def test_six_decimals_round_the_exact_value(spark):
    rng = random.Random(1)
    values = [55.8615995, 0.0, -0.0, 0.5e-6, 1.5e-6, 0.9999995, 179.9999996, -90.0, 1e-9, 2.0 ** -21, 0.0001225]
    values += [rng.uniform(-180, 180) for _ in range(3000)] + [round(rng.uniform(-180, 180), 7) for _ in range(3000)]
    values += [rng.choice([-1, 1]) * math.exp(rng.uniform(-18, 0)) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", six_decimals("x").alias("s")).collect()
    exact = Decimal("0.000001")
    assert [r.s for r in rows] == [str(Decimal(r.x).quantize(exact, ROUND_HALF_UP)) if abs(r.x) >= 1e-6 else f"{Decimal(r.x).quantize(exact, ROUND_HALF_UP):f}" for r in rows]


@pytest.mark.parametrize("keywords", [["RT"], [["RT"]], [["rt"]], [" Rt "]])
def test_keywords_match_as_typed(spark, keywords):
    posts = spark.createDataFrame([(1, "RT @x: hi"), (2, "art"), (3, None)], "post_id long, text string")
    assert [r.post_id for r in filters.filter_keywords(posts, keywords).collect()] == [1]


def test_a_feed_without_messages_is_empty(spark, sf_small):
    assert jobs.cell_feed(spark, sf_small, keywords=["zzzznothing"]).count() == 0


def test_results_do_not_depend_on_session_settings(spark, sf_small):
    def results():
        return (sorted(map(tuple, jobs.late_statuses(spark, sf_small).select("post_id", "behind_ms").collect())),
                sorted((str(r.day), r.cell_lat, r.cell_lng, r.n_posts)
                       for r in jobs.cell_daily_activity(spark, sf_small).select("day", "cell_lat", "cell_lng", "n_posts").collect()),
                jobs.expire_posts(spark, sf_small).count())

    expected = results()
    changed = {"spark.sql.exchange.reuse": "false", "spark.sql.session.timeZone": "America/New_York"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        assert results() == expected
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_only_whole_json_objects_with_a_readable_time_are_statuses(spark):
    """Records made up for the test."""
    from cellpulse.sources import feed
    iso = '"created_at": "2026-03-01T00:00:00.000Z"'
    records = [('{"id": 1, %s}' % iso, "status"), (' {"id": 2, %s} \n' % iso, "status"), ('{"id": 3, %s} junk' % iso, "bad"), ('{"id": 4, %s} {"a": {}}' % iso, "bad"),
               ('{"id": 5, %s}, {}' % iso, "bad"), ('{"id": 6, "created_at": 1772323200000}', "status"), ('{"id": 7, "created_at": "1772323200000"}', "bad"),
               ('{"id": 8, %s, "a": [1, "]}"]}' % iso, "status"), ('{"delete": {}} x', "bad"), ('{"delete": {}}', "notice"), ("", "bad"), ("null", "bad"), (None, "bad"),
               ("[{}]", "bad")]
    rows = spark.createDataFrame([(0, i, None, value) for i, (value, _) in enumerate(records)], feed.STATUS_FEED_SCHEMA)
    found = {r.feed_offset: r.kind for r in feed.classify_records(rows).collect()}
    assert [found[i] for i in range(len(records))] == [kind for _, kind in records]
