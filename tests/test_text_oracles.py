"""Text features and both classifiers match their oracle SQL."""

import pytest

from cellpulse import jobs
from cellpulse.operators import classify, textfeatures
from cellpulse.sources import models
from tests.oracle import assert_same, duck

CASES = {
    "bag_of_words": (jobs.bag_of_words, textfeatures.BAG_OF_WORDS_SQL),
    "bigram_terms": (jobs.bigram_terms, textfeatures.BIGRAM_TERMS_SQL),
    "tfidf_features": (jobs.tfidf_features, textfeatures.TFIDF_FEATURES_SQL),
    "topic_scores": (jobs.topic_scores, classify.TOPIC_SCORES_SQL),
    "classify_topic": (jobs.classify_topic, classify.CLASSIFY_TOPIC_SQL),
    "sentiment_decision": (jobs.sentiment_decision, classify.SENTIMENT_DECISION_SQL),
    "classify_sentiment": (jobs.classify_sentiment, classify.CLASSIFY_SENTIMENT_SQL),
    "load_topic_model": (jobs.load_topic_model, models.LOAD_TOPIC_MODEL_SQL),
    "load_sentiment_model": (jobs.load_sentiment_model, models.LOAD_SENTIMENT_MODEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_dirty_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_classify_cells_small(spark, sf_small):
    assert_same(jobs.classify_cells(spark, sf_small), duck(sf_small), classify.CLASSIFY_CELLS_SQL)


def test_classify_cells_dirty(spark, odd_dir):
    assert_same(jobs.classify_cells(spark, odd_dir), duck(odd_dir), classify.CLASSIFY_CELLS_SQL)
