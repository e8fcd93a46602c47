"""Sliding-window groups of cells: 5 s windows sliding by 2 s, ending on even seconds.

Every operator here is a grouped aggregation over ``window()`` and so runs
unchanged on a stream with a watermark. The grouping key always includes the
window, so a busy cell is split into bounded groups of a few seconds each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.geo import cell_index, cell_key, has_location, out_of_range, six_decimals
from cellpulse.functions.time import LIFETIME_MS, SLIDE_SECONDS, WINDOW_SECONDS, sliding_window
from cellpulse.sources.statuses import LOCATED_SQL_CTE, POSTS_SQL_CTE

POST_STRUCT = ["ts", "post_id", "lat", "lng", "text"]


def window_posts(cells: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """One row per window and cell: its located posts sorted by (ts, post_id)."""
    return (cells.groupBy(sliding_window("ts", length_s, slide_s).alias("w"), "cell_lat", "cell_lng")
            .agg(F.sort_array(F.collect_list(F.struct(*POST_STRUCT))).alias("posts"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "cell_lat", "cell_lng", "posts"))


def deliver(posts: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Each row once for every window that holds it, with the window's end as ``window_end``."""
    return posts.select("*", sliding_window("ts", length_s, slide_s).alias("w")).withColumn("window_end", F.col("w.end")).drop("w")


def window_deliveries(cells: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """One row per window and located post in it: each post is delivered 2 or 3 times."""
    return deliver(cells, length_s, slide_s).select("window_end", "post_id", "ts", "cell_lat", "cell_lng", "lat", "lng", "text")


def window_cell_sizes(cells: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Located posts per window and cell."""
    return (cells.groupBy(sliding_window("ts", length_s, slide_s).alias("w"), "cell_lat", "cell_lng")
            .agg(F.count("*").alias("n_posts"))
            .select(F.col("w.end").alias("window_end"), "cell_lat", "cell_lng", "n_posts"))


def keyed_posts(posts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Posts keyed for the window report: located posts by cell, unlocated ones
    under a null cell; posts with an out-of-range coordinate are dropped."""
    located = has_location()
    return posts.filter(~out_of_range()).select("post_id", "ts", "lat", "lng", *(extra or []), F.when(located, cell_index("lat")).alias("cell_lat"),
                                                F.when(located, cell_index("lng")).alias("cell_lng"))


def window_cell_count(posts: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Per window with posts: n_cells (cells with located posts) and n_keys, which
    counts one more key when the window holds an unlocated post.

    Two chained aggregations (window and key, then window), which Structured
    Streaming also runs in append mode.
    """
    keys = (keyed_posts(posts)
            .groupBy(sliding_window("ts", length_s, slide_s).alias("w"), "cell_lat", "cell_lng")
            .agg(F.count("*").alias("k")))
    return (keys.groupBy("w")
            .agg(F.count("cell_lat").alias("n_cells"), F.count("*").alias("n_keys"))
            .select(F.col("w.end").alias("window_end"), "n_cells", "n_keys"))


def live_cell_count(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Per even second E: cells holding a post live just before E, i.e. E - 6 s <= ts < E."""
    live = (cells.groupBy(sliding_window("ts", lifetime_ms // 1000, slide_s).alias("w"), "cell_lat", "cell_lng")
            .agg(F.count("*").alias("k")))
    return live.groupBy("w").agg(F.count("*").alias("n_cells")).select(
        F.col("w.end").alias("window_end"), "n_cells")


def report_lines(delivered: DataFrame) -> DataFrame:
    """The console report as rows: one header per window, one line per delivered located post.

    ``delivered`` has the posts of each window (window_end, post_id, lat, lng and cell), unlocated ones under a null cell.
    """
    keys = delivered.groupBy("window_end", "cell_lat", "cell_lng").agg(F.count("*").alias("k")).groupBy("window_end").agg(F.count("*").alias("n_keys"))
    headers = keys.select("window_end", F.lit("header").alias("kind"), F.lit(None).cast("bigint").alias("post_id"),
                          F.format_string("Tweets in last 60 seconds (%d total):", "n_keys").alias("line"))
    lines = delivered.filter("cell_lat IS NOT NULL").select(
        "window_end", F.lit("delivery").alias("kind"), "post_id",
        F.format_string("geoKey: %s lat:%s lng:%s", cell_key(), six_decimals("lat"), six_decimals("lng")).alias("line"))
    return headers.unionByName(lines)


def console_lines(posts: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """The console report of posts (post_id, ts, lat, lng); they are read twice, so store them if they are costly."""
    return report_lines(deliver(keyed_posts(posts), length_s, slide_s))


# Oracle SQL (DuckDB). A post at ms belongs to the windows ending on the
# even seconds E with ms < E <= ms + 5000.

WINDOW_ENDS_SQL = "unnest(range((ms // 2000 + 1) * 2000, ms + 5001, 2000))"

WINDOW_CELL_SIZES_SQL = f"""WITH {LOCATED_SQL_CTE},
w AS (SELECT {WINDOW_ENDS_SQL} AS e, cell_lat, cell_lng, post_id FROM loc)
SELECT make_timestamp(e * 1000) AS window_end, cell_lat, cell_lng, count(*) AS n_posts
FROM w GROUP BY e, cell_lat, cell_lng"""

WINDOW_DELIVERIES_SQL = f"""WITH {LOCATED_SQL_CTE},
w AS (SELECT {WINDOW_ENDS_SQL} AS e, * FROM loc)
SELECT make_timestamp(e * 1000) AS window_end, post_id, ts, cell_lat, cell_lng, lat, lng, text FROM w"""

WINDOW_POSTS_SQL = f"""WITH {LOCATED_SQL_CTE},
w AS (SELECT {WINDOW_ENDS_SQL} AS e, * FROM loc)
SELECT make_timestamp((e - 5000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end, cell_lat, cell_lng,
       list({{'ts': ts, 'post_id': post_id, 'lat': lat, 'lng': lng, 'text': text}} ORDER BY ts, post_id) AS posts
FROM w GROUP BY e, cell_lat, cell_lng"""

WINDOW_CELL_COUNT_SQL = f"""WITH {POSTS_SQL_CTE},
k AS (SELECT epoch_us(ts) // 1000 AS ms,
             CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN floor(lat * 10000)::BIGINT END AS cl,
             CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN floor(lng * 10000)::BIGINT END AS cg
      FROM p WHERE NOT (coalesce(abs(lat) > 90, false) OR coalesce(abs(lng) > 180, false))),
w AS (SELECT {WINDOW_ENDS_SQL} AS e, cl, cg FROM k)
SELECT make_timestamp(e * 1000) AS window_end,
       count(DISTINCT (cl, cg)) FILTER (WHERE cl IS NOT NULL) AS n_cells,
       count(DISTINCT (cl, cg)) FILTER (WHERE cl IS NOT NULL) + max(CASE WHEN cl IS NULL THEN 1 ELSE 0 END) AS n_keys
FROM w GROUP BY e"""

LIVE_CELL_COUNT_SQL = f"""WITH {LOCATED_SQL_CTE},
w AS (SELECT unnest(range((ms // 2000 + 1) * 2000, ms + 6001, 2000)) AS e, cell_lat, cell_lng FROM loc)
SELECT make_timestamp(e * 1000) AS window_end, count(DISTINCT (cell_lat, cell_lng)) AS n_cells FROM w GROUP BY e"""
