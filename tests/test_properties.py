"""Laws the cell jobs keep on real and dirty tables, whatever the plan's knobs."""

import pytest
from pyspark.sql import functions as F

from cellpulse import jobs
from cellpulse.operators import buffers, filters, windows
from tests.oracle import spark_rows


@pytest.fixture(scope="module", params=["small", "dirty"])
def located(request, spark, sf_small, odd_dir):
    folder = sf_small if request.param == "small" else odd_dir
    return jobs.cells(spark, folder)


def test_bucket_size_does_not_change_summaries(located):
    base = spark_rows(buffers.cell_summaries(located, bucket_ms=60_000))
    for bucket_ms in (6_000, 10_000, 86_400_000):
        assert spark_rows(buffers.cell_summaries(located, bucket_ms=bucket_ms)) == base


def test_input_partitioning_does_not_change_summaries(located):
    base = spark_rows(buffers.cell_summaries(located))
    assert spark_rows(buffers.cell_summaries(located.repartition(7, "post_id"))) == base
    assert spark_rows(buffers.cell_summaries(located.coalesce(1))) == base


def test_replayed_rows_can_be_dropped_inside_the_buffer_shuffle(located):
    base = spark_rows(buffers.cell_summaries(located))
    replayed = located.unionByName(located.limit(50))
    again = buffers.summaries_from_buffers(buffers.buffer_rows(buffers.once_rows(replayed), dedupe=True))
    assert spark_rows(again) == base


def test_each_post_in_two_or_three_windows(located):
    per_post = windows.window_deliveries(located).groupBy("post_id").count()
    bad = per_post.filter(~F.col("count").isin(2, 3)).count()
    assert bad == 0
    assert per_post.count() == located.count()


def test_runs_match_tombstones(located):
    runs = buffers.cell_activity_runs(located)
    tombs = buffers.cell_tombstones(located)
    assert runs.count() == tombs.count()
    assert runs.agg(F.sum("n_posts")).first()[0] == located.count()
    got = {(r.cell_lat, r.cell_lng, r.run_end) for r in runs.collect()}
    assert got == {(r.cell_lat, r.cell_lng, r.ts) for r in tombs.collect()}


def test_capped_buffer_with_large_cap_equals_updates(located):
    capped = buffers.capped_cell_buffer(located, k=10_000).select(
        F.lit("update").alias("kind"), "ts", "post_id", "cell_lat", "cell_lng", "n", "avg_lat", "avg_lng", "text")
    updates = buffers.cell_summaries(located).filter("kind = 'update'")
    assert spark_rows(capped) == spark_rows(updates)


def test_buffer_starts_with_its_post(located):
    b = buffers.cell_buffer(located)
    assert b.filter(F.col("buffer")[0]["post_id"] != F.col("post_id")).count() == 0


@pytest.fixture(scope="module")
def model_pair(spark, sf_small):
    return jobs.models(spark, sf_small)


@pytest.mark.parametrize("delivery", ["once", "windowed"])
def test_scores_from_posts_equal_scores_from_combined_text(located, model_pair, delivery):
    from cellpulse.operators import classify
    from cellpulse.plans import feed
    m = model_pair
    by_posts = feed.classified_summaries(located, m, delivery)
    rows = located if delivery == "once" else windows.window_deliveries(located)
    summaries = buffers.cell_summaries(rows) if delivery == "once" else buffers.windowed_summaries(rows)
    by_text = classify.classify_cells(summaries, m.topic, m.sentiment)
    assert spark_rows(by_posts) == spark_rows(by_text)
