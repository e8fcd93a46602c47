"""Keyword and area filters, projections and the cell snap."""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.geo import (cell_index, cell_key, has_location, in_box, is_located,
                                     out_of_range)
from cellpulse.functions.exprs import bind
from cellpulse.functions.text import TOKEN_PATTERN, tokens
from cellpulse.sources.statuses import POSTS_SQL_CTE

WORLD_BOX = (-180.0, -90.0, 180.0, 90.0)  # west, south, east, north: longitude first

# Keyword lists up to this size are matched row by row without a shuffle; longer
# lists are matched through a join of post tokens with keyword words.
MAX_INLINE_KEYWORDS = 10_000


def keyword_words(keywords: list[str | list[str]]) -> list[list[str]]:
    """Each keyword as its lower-case tokens; a keyword is a string or a list of words. Those without a token go."""
    texts = (k if isinstance(k, str) else " ".join(k) for k in keywords)
    words = (regex.findall(TOKEN_PATTERN, text.lower()) for text in texts)
    return [found for found in words if found]


def keyword_match(toks: Column, keywords: list[list[str]]) -> Column:
    """True when every word of some keyword is among the tokens (keywords given as word lists)."""
    if not keywords:
        return F.lit(True)
    kw = F.array(*[F.array(*[F.lit(w) for w in words]) for words in keywords])
    return F.coalesce(bind(toks, lambda t: F.exists(
        kw, lambda words: F.forall(words, lambda w: F.array_contains(t, w)))), F.lit(False))


def filter_keywords(posts: DataFrame, keywords: list[str | list[str]] | None) -> DataFrame:
    """Keep posts whose tokens contain all words of any keyword; no keywords keeps all.

    A keyword is a string or a list of words; case does not matter. Null text matches no keyword.
    """
    keywords = keyword_words(keywords or [])
    if not keywords:
        return posts
    if len(keywords) <= MAX_INLINE_KEYWORDS:
        return posts.filter(keyword_match(tokens("text"), keywords))
    spark = posts.sparkSession
    kw = spark.createDataFrame([(i, w, len(ws)) for i, ws in enumerate(keywords) for w in ws],
                               "kw_id int, word string, n_words int")
    hits = (posts.select("post_id", F.explode(F.array_distinct(tokens("text"))).alias("word"))
            .join(kw, "word")
            .groupBy("post_id", "kw_id", "n_words").agg(F.count("*").alias("k"))
            .filter("k = n_words").select("post_id").distinct())
    return posts.join(hits, "post_id", "left_semi")


def filter_bbox(posts: DataFrame, box: tuple | list | None = None) -> DataFrame:
    """Keep posts inside [west, south, east, north], edges included; default the world."""
    west, south, east, north = box if box is not None else WORLD_BOX
    return posts.filter(in_box(west, south, east, north))


def geotagged_posts(posts: DataFrame) -> DataFrame:
    """Posts with both coordinates present; no range check, text kept as is."""
    return posts.filter(has_location())


def located_posts(posts: DataFrame) -> DataFrame:
    """Posts with both coordinates present and inside the world box."""
    return posts.filter(is_located())


def with_cell(posts: DataFrame) -> DataFrame:
    """Add cell_lat and cell_lng, the 0.0001-degree cell of each post."""
    return posts.withColumn("cell_lat", cell_index("lat")).withColumn("cell_lng", cell_index("lng"))


def assign_cell(posts: DataFrame) -> DataFrame:
    """post_id, cell_lat, cell_lng and the text key for every post with a location."""
    return (with_cell(geotagged_posts(posts))
            .select("post_id", "cell_lat", "cell_lng", cell_key().alias("cell_key")))


def located_cells(posts: DataFrame) -> DataFrame:
    """Located posts with their cell: the input of every cell-level job."""
    return with_cell(located_posts(posts))


def validate_posts(posts: DataFrame) -> DataFrame:
    """One row per post and issue: no_location, out_of_range, origin, no_text."""
    issues = F.array(
        F.when(~has_location(), F.lit("no_location")),
        F.when(out_of_range(), F.lit("out_of_range")),
        F.when((F.col("lat") == 0.0) & (F.col("lng") == 0.0), F.lit("origin")),
        F.when(F.col("text").isNull() | ~F.col("text").rlike(r"(?U)\S"), F.lit("no_text")),
    )
    return (posts.select("post_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


# Oracle SQL (DuckDB): the same results stated independently, used by the tests.

GEOTAGGED_POSTS_SQL = f"""WITH {POSTS_SQL_CTE}
SELECT post_id, ts, lat, lng, text FROM p WHERE lat IS NOT NULL AND lng IS NOT NULL"""

FILTER_BBOX_SQL = f"""WITH {POSTS_SQL_CTE}
SELECT post_id, ts, lat, lng, text FROM p
WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"""

ASSIGN_CELL_SQL = f"""WITH {POSTS_SQL_CTE},
c AS (SELECT post_id, floor(lat * 10000)::BIGINT AS cell_lat, floor(lng * 10000)::BIGINT AS cell_lng
      FROM p WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT post_id, cell_lat, cell_lng, cell_lat::DOUBLE::VARCHAR || ':' || cell_lng::DOUBLE::VARCHAR AS cell_key FROM c"""

KEYWORDS_SQL_CTE = r"""kw AS (
  SELECT DISTINCT words FROM (
    SELECT list_distinct(regexp_extract_all(lower(k), '[\p{L}\p{N}_#@]+')) AS words
    FROM (SELECT unnest(string_split(keywords, ',')) AS k FROM track_rules WHERE active))
  WHERE len(words) > 0)"""

FILTER_KEYWORDS_SQL = f"""WITH {POSTS_SQL_CTE}, {KEYWORDS_SQL_CTE},
t AS (SELECT *, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_#@]+') AS toks FROM p)
SELECT post_id, ts, lat, lng, text FROM t
WHERE NOT EXISTS (SELECT 1 FROM kw)
   OR EXISTS (SELECT 1 FROM kw WHERE coalesce(list_has_all(t.toks, kw.words), false))"""

VALIDATE_STATUSES_SQL = f"""WITH {POSTS_SQL_CTE}
SELECT post_id, 'no_location' AS issue FROM p WHERE lat IS NULL OR lng IS NULL
UNION ALL SELECT post_id, 'out_of_range' FROM p WHERE abs(lat) > 90 OR abs(lng) > 180
UNION ALL SELECT post_id, 'origin' FROM p WHERE lat = 0 AND lng = 0
UNION ALL SELECT post_id, 'no_text' FROM p WHERE text IS NULL OR trim(regexp_replace(text, '\\s', ' ', 'g')) = ''"""
