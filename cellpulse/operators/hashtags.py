"""Hashtag popularity over sliding windows and per hour."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.text import hashtags, tokens
from cellpulse.functions.time import millis, utc_hour
from cellpulse.operators.topk import top_k
from cellpulse.sources.statuses import POSTS_SQL_CTE


def hashtag_uses(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ts, hashtag (lower case, with '#')."""
    return posts.select("ts", F.explode(hashtags(tokens("text"))).alias("hashtag"))


def popular_hashtags(posts: DataFrame, length_s: int = 60, slide_s: int = 2, k: int = 10) -> DataFrame:
    """Top k hashtags of every window [E - length, E), E on multiples of the slide.

    Uses are counted per slide first, then each slide's counts are added to
    the length/slide windows that contain it, so the fan-out applies to
    aggregated counts rather than to every use.
    """
    slide_ms = slide_s * 1000
    per_slide = (hashtag_uses(posts)
                 .groupBy(((F.floor(millis("ts") / slide_ms) + 1) * slide_ms).alias("slide_end_ms"), "hashtag")
                 .agg(F.count("*").alias("k")))
    n_windows = length_s // slide_s
    spread = per_slide.select("hashtag", "k", F.explode(
        F.sequence(F.col("slide_end_ms"), F.col("slide_end_ms") + (n_windows - 1) * slide_ms, F.lit(slide_ms))
    ).alias("end_ms"))
    counts = spread.groupBy("end_ms", "hashtag").agg(F.sum("k").cast("bigint").alias("n"))
    ranked = top_k(counts, ["end_ms"], [F.col("n").desc(), F.col("hashtag")], k, shard_cols=["hashtag"])
    return ranked.select(F.timestamp_millis("end_ms").alias("window_end"), F.col("rank").cast("int").alias("rank"),
                         "hashtag", "n")


def approx_popular_hashtags(posts: DataFrame, support: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Hourly heavy hitters: tags that hold about ``support`` of the hour's uses or more, with estimated counts.

    A sketch of ``tracked`` tags per hour stands for all of them; sketches are merged, so neither memory nor shuffles
    grow with the number of tags. An estimate is never too low, and too high by less than 4 / ``tracked`` of the uses.
    """
    most = math.ceil(1 / support)  # tags can hold that share each
    hours = hashtag_uses(posts).groupBy(utc_hour("ts").alias("hour")).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(hashtag, {most}, {tracked})").alias("top"))
    return hours.select("hour", "total", F.inline("top")).where(F.col("count") >= F.col("total") * support).select(
        "hour", F.col("item").alias("hashtag"), F.col("count").alias("n_est"))


# Oracle SQL (DuckDB): the same results stated independently, used by the tests.
POPULAR_HASHTAGS_SQL = f"""WITH {POSTS_SQL_CTE},
h AS (SELECT epoch_us(ts) // 1000 AS ms, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_#@]+')) AS tag FROM p),
u AS (SELECT * FROM h WHERE tag LIKE '#%' AND length(tag) > 1),
w AS (SELECT unnest(range((ms // 2000 + 1) * 2000, ms + 60001, 2000)) AS e, tag FROM u),
c AS (SELECT e, tag, count(*) AS n FROM w GROUP BY e, tag)
SELECT make_timestamp(e * 1000) AS window_end, rank::INTEGER AS rank, tag AS hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) AS rank FROM c) WHERE rank <= 10"""
