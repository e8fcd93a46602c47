"""What the jobs read: no texts where they need none, and filters that reach the table scan."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from cellpulse import jobs
from cellpulse.operators import classify, textfeatures
from cellpulse.sources.models import SentimentModel, TopicModel


def plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


@pytest.mark.parametrize("job", [
    jobs.top_cells_per_day, jobs.window_cell_count, jobs.window_cell_sizes, jobs.live_cell_count, jobs.cell_tombstones,
    jobs.cell_centroid, jobs.cell_activity_runs, jobs.cell_daily_activity, jobs.coarse_cell_counts, jobs.expire_posts])
def test_jobs_without_texts_do_not_read_them(spark, sf_small, job):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)", plan(job(spark, sf_small)))
    assert schemas and not any("text:" in schema for schema in schemas)


@pytest.mark.parametrize("job, condition", [
    (jobs.filter_bbox, "GreaterThanOrEqual(lat,"), (jobs.geotagged_posts, "IsNotNull(lng)"),
    (jobs.top_cells_per_day, "GreaterThanOrEqual(lat,"), (jobs.expire_posts, "GreaterThanOrEqual(created_at,")])
def test_filters_reach_the_scan(spark, sf_small, job, condition):
    pushed = re.findall(r"PushedFilters: (.*)", plan(job(spark, sf_small)))
    assert pushed and all(condition in filters for filters in pushed)


@pytest.mark.parametrize("job", [jobs.cell_tombstones, jobs.cell_activity_runs, jobs.max_buffer_per_cell, jobs.approx_buffer_size_quantiles])
def test_buffer_sizes_need_no_arrays(spark, sf_small, job):
    assert "collect_list" not in plan(job(spark, sf_small))


def test_quiet_cells_need_no_full_sketch(spark, sf_small):
    """The buffers of approx_count_distinct have their full size from the first author on."""
    assert "approx_count_distinct" not in plan(jobs.approx_distinct_users_per_cell(spark, sf_small))


def test_terms_are_counted_without_a_shuffle(spark):
    posts = spark.createDataFrame([(1, "b x b X c"), (2, "b x b x"), (3, ""), (4, None), (5, "the")], "post_id long, text string")
    terms = spark.sql("SELECT 'b x' AS term, 2.0D AS idf")
    words, features = textfeatures.bag_of_words(posts), textfeatures.tfidf_features(posts, SentimentModel(terms, n_docs=1, n_terms=1))
    assert not any(re.search(r"\bExchange\b", plan(df)) for df in (words, features))
    assert set(map(tuple, words.collect())) == {(1, "b", 2), (1, "x", 2), (1, "c", 1), (2, "b", 2), (2, "x", 2)}
    assert set(map(tuple, features.collect())) == {(1, "b x", 2, 4.0), (2, "b x", 2, 4.0)}


def test_scoring_meets_one_model_row_per_term(spark):
    weights = spark.sql("SELECT * FROM VALUES ('goal', 1, 0.5D), ('goal', 2, 1.5D), ('the', 1, 9.0D) AS t(term, label_id, weight)")
    model = TopicModel(labels=None, terms=weights, label_rows=[(1, "sport", 0.0), (2, "news", 0.0)], n_terms=3)
    assert [tuple(r) for r in classify.model_table(model, None)[0].collect()] == [("goal", 0.5, 1.5)]
