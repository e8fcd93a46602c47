"""Matching posts with subscriptions, against a check of every post with every rule."""

import random

from pyspark.sql import functions as F

from cellpulse import jobs
from cellpulse.operators import buffers, filters, rules
from cellpulse.plans import feed
from cellpulse.sources.rules import TRACK_RULES_SCHEMA
from tests.oracle import spark_rows

WORDS = ["rain", "sun", "#fog", "big game", "Big", "game"]


def test_matches_equal_a_check_of_every_pair(spark):
    rng = random.Random(3)
    place = lambda: (rng.choice([-90.0, -0.0, 0.5, 90.0, rng.uniform(-90, 90)]), rng.choice([-180.0, 0.5, 180.0, rng.uniform(-180, 180)]))
    posts = [(i, *place(), rng.choice([None, "", " ".join(rng.choices(WORDS, k=3))])) for i in range(200)]
    table = [(1, None, None, True), (2, " , ", [0.5, 0.5, 0.5, 0.5], True), (3, "RAIN,rain", None, True), (4, "sun", None, False),
             (5, None, [10.0, 0.0, -10.0, 5.0], True), (6, "game  BIG,#fog", [-180.0, -90.0, 0.5, 90.0], True)]
    for i in range(7, 40):
        (south, west), size = place(), rng.choice([0.001, 0.3, 7, 80, 400])
        table.append((i, rng.choice([None, "", "sun,big game"]), [west, south, west + size, south + size], True))

    def fits(post, rule):
        _, lat, lng, text = post
        west, south, east, north = rule[2] or (-180, -90, 180, 90)
        wanted = [k.lower().split() for k in (rule[1] or "").split(",") if k.strip()]
        found = (text or "").lower().split()
        return rule[3] and south <= lat <= north and west <= lng <= east and (
            not wanted or any(set(k) <= set(found) for k in wanted))

    df = spark.createDataFrame(posts, "post_id long, lat double, lng double, text string").selectExpr("*", "timestamp_seconds(post_id) AS ts")
    got = rules.rule_matches(filters.located_cells(df), spark.createDataFrame(table, TRACK_RULES_SCHEMA))
    assert sorted((r.rule_id, r.post_id) for r in got.collect()) == sorted((r[0], p[0]) for r in table for p in posts if fits(p, r))


def test_each_subscriber_gets_a_feed_of_their_own_posts(spark, sf_small):
    """Every rule's summaries equal those of the whole feed over the rule's posts alone."""
    m, cells = jobs.models(spark, sf_small), jobs.cells(spark, sf_small).cache()
    found = jobs.rule_cell_feed(spark, sf_small).cache()
    matches = jobs.rule_matches(spark, sf_small).cache()
    by_size = [r.rule_id for r in matches.groupBy("rule_id").count().orderBy("count").collect()]
    for rule in (by_size[0], by_size[len(by_size) // 2], by_size[-1]):
        own = cells.join(matches.where(F.col("rule_id") == rule), "post_id", "left_semi")
        want = buffers.drop_origin_cells(feed.classified_summaries(own, m))
        assert spark_rows(found.where(F.col("rule_id") == rule).select(*want.columns)) == spark_rows(want)
    assert {r.rule_id for r in found.select("rule_id").distinct().collect()} == set(by_size)
