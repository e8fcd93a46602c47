"""Word and bigram features of post texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.exprs import explode_once
from cellpulse.functions.text import bigrams, term_counts, tokens, topic_words
from cellpulse.sources.models import SentimentModel
from cellpulse.functions.joins import sized_broadcast
from cellpulse.sources.statuses import POSTS_SQL_CTE


def bag_of_words(posts: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """One row per post and distinct non-stop-word token with its count. Each post is counted where it is."""
    return posts.select(key, explode_once(term_counts(topic_words(tokens(text)))).alias("t")).where("t IS NOT NULL").select(key, "t.*")


def bigram_terms(posts: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """One row per post and bigram position: adjacent tokens joined by a space."""
    return posts.select(key, F.posexplode(bigrams(tokens(text))).alias("position", "bigram")) \
        .select(key, F.col("position").cast("int").alias("position"), "bigram")


def tfidf_features(posts: DataFrame, model: SentimentModel, key: str = "post_id", text: str = "text") -> DataFrame:
    """One row per post and distinct model bigram: tf and tf x idf. Each post is counted where it is."""
    tf = posts.select(key, explode_once(term_counts(bigrams(tokens(text)))).alias("t")).select(key, "t.term", F.col("t.count").alias("tf"))
    terms = sized_broadcast(model.terms.select("term", "idf"), model.n_terms)
    return tf.join(terms, "term").select(key, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"))


# Oracle SQL (DuckDB): the same results stated independently, used by the tests.
TOKENS_SQL = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_#@]+')"
STOP_WORDS_SQL = "('the', 'a', 'an', 'of', 'in', 'for', 'by', 'on')"
SENTIMENT_TERMS_SQL_CTE = """sm AS (SELECT unnest(e.terms) AS term, unnest(e.idf) AS idf, unnest(c.weights) AS weight
       FROM sentiment_extractor e JOIN sentiment_classifier c USING (model_id) WHERE model_id = 1)"""
BIGRAMS_SQL_CTE = f"""toks AS (SELECT post_id, text, {TOKENS_SQL} AS t FROM p),
bi AS (SELECT post_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM toks)"""

BAG_OF_WORDS_SQL = f"""WITH {POSTS_SQL_CTE},
w AS (SELECT post_id, unnest({TOKENS_SQL}) AS term FROM p)
SELECT post_id, term, count(*) AS count FROM w WHERE term NOT IN {STOP_WORDS_SQL} GROUP BY post_id, term"""

BIGRAM_TERMS_SQL = f"""WITH {POSTS_SQL_CTE}, toks AS (SELECT post_id, {TOKENS_SQL} AS t FROM p)
SELECT post_id, (i - 1)::INTEGER AS position, t[i] || ' ' || t[i + 1] AS bigram
FROM (SELECT post_id, t, unnest(range(1, len(t))) AS i FROM toks)"""

TFIDF_FEATURES_SQL = f"""WITH {POSTS_SQL_CTE}, {BIGRAMS_SQL_CTE}, {SENTIMENT_TERMS_SQL_CTE}
SELECT post_id, term, count(*) AS tf, count(*) * any_value(idf) AS tfidf
FROM bi JOIN sm USING (term) GROUP BY post_id, term"""
