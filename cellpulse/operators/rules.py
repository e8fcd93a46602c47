"""Fan posts out to the keyword-and-area subscriptions they satisfy.

Posts meet rules through equi-joins only, so any number of rules will do. A rule with keywords is found
by the longest word of each keyword, as long words are rarely frequent ones. A rule without keywords is
found by its area: on a grid whose squares are at least as large as its box, the box touches a few squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.text import tokens
from cellpulse.functions.time import sliding_window
from cellpulse.sources.rules import rule_keywords
from cellpulse.sources.statuses import LOCATED_SQL_CTE

GRID_DEGREES = (360.0, 60.0, 10.0, 1.0, 0.1, 0.01)
WORLD_PARTS = 64
POST_FIELDS = ["post_id", "ts", "lat", "lng", "cell_lat", "cell_lng"]
IN_BOX = "lat BETWEEN south AND north AND lng BETWEEN west AND east"


def rule_boxes(rules: DataFrame) -> DataFrame:
    """(rule_id, west, south, east, north) of every active rule; without a box, the whole world."""
    bounds = [F.greatest(F.lit(-180.0), F.get("box", F.lit(0))), F.greatest(F.lit(-90.0), F.get("box", F.lit(1))),
              F.least(F.lit(180.0), F.get("box", F.lit(2))), F.least(F.lit(90.0), F.get("box", F.lit(3)))]
    return (rules.filter("active")
            .select("rule_id", *[x.alias(name) for x, name in zip(bounds, ["west", "south", "east", "north"])])
            .filter("west <= east AND south <= north").distinct())


def _square(coord: str, origin: float, degrees: Column) -> Column:
    return F.floor((F.col(coord) + F.lit(origin)) / degrees)


def _by_keyword(located: DataFrame, boxes: DataFrame, keywords: DataFrame) -> DataFrame:
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))["word"]
    wanted = keywords.join(boxes, "rule_id").withColumn("word", longest)
    posts = located.select(*POST_FIELDS, F.array_distinct(tokens("text")).alias("found"))
    hits = posts.withColumn("word", F.explode("found")).join(wanted, "word")
    every_word = F.size(F.array_except("words", "found")) == 0
    return hits.filter(F.expr(IN_BOX) & every_word).select("rule_id", *POST_FIELDS).dropDuplicates(["rule_id", "post_id"])


def _by_area(located: DataFrame, boxes: DataFrame) -> DataFrame:
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    on_grid = boxes.withColumn("degrees", F.array_min(F.filter(F.array(*map(F.lit, GRID_DEGREES)), lambda d: d >= extent)))
    used = [row.degrees for row in on_grid.select("degrees").distinct().collect()]
    d, world = F.col("degrees"), F.col("degrees") == GRID_DEGREES[0]
    # The largest square is the whole world. Its posts are dealt over several keys instead, and its rules go to all.
    across = F.when(world, F.sequence(F.lit(0), F.lit(WORLD_PARTS - 1))).otherwise(
        F.sequence(_square("west", 180.0, d), _square("east", 180.0, d)))
    up = F.when(world, F.array(F.lit(0))).otherwise(F.sequence(_square("south", 90.0, d), _square("north", 90.0, d)))
    squares = on_grid.withColumn("x", F.explode(across)).withColumn("y", F.explode(up))
    posts = located.select(*POST_FIELDS, F.explode(F.array(*map(F.lit, used)).cast("array<double>")).alias("degrees")).withColumns({
        "x": F.when(world, F.pmod(F.xxhash64("post_id"), F.lit(WORLD_PARTS))).otherwise(_square("lng", 180.0, d)),
        "y": F.when(world, 0).otherwise(_square("lat", 90.0, d))})
    return posts.join(squares, ["degrees", "x", "y"]).filter(IN_BOX).select("rule_id", *POST_FIELDS)


def rule_matches(located: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per active rule and located post that matches its keywords and box: rule_id and the post.

    ``located`` has posts with their cell, ``rules`` is the table of track rules. A rule without
    usable keywords matches any text.
    """
    boxes, keywords = rule_boxes(rules), rule_keywords(rules)
    return _by_keyword(located, boxes, keywords).unionByName(
        _by_area(located, boxes.join(keywords, "rule_id", "left_anti")))


def rule_window_counts(matches: DataFrame, length_s: int = 5, slide_s: int = 2) -> DataFrame:
    """Per rule and sliding window: matching posts and their distinct cells."""
    per_cell = (matches.groupBy("rule_id", sliding_window("ts", length_s, slide_s).alias("w"), "cell_lat", "cell_lng")
                .agg(F.count("*").alias("k")))
    return per_cell.groupBy("rule_id", "w").agg(F.sum("k").cast("bigint").alias("n_posts"),
                                                F.count("*").alias("n_cells")) \
        .select("rule_id", F.col("w.end").alias("window_end"), "n_posts", "n_cells")


# Oracle SQL (DuckDB): the same results stated independently, used by the tests.
RULE_MATCHES_SQL = LOCATED_SQL_CTE + r""",
kw AS (SELECT rule_id, list_distinct(regexp_extract_all(lower(k), '[\p{L}\p{N}_#@]+')) AS words
       FROM (SELECT rule_id, unnest(string_split(keywords, ',')) AS k FROM track_rules WHERE active)),
kw2 AS (SELECT * FROM kw WHERE len(words) > 0),
t AS (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_#@]+') AS toks FROM loc),
r AS (SELECT rule_id, coalesce(box[1], -180) AS w, coalesce(box[2], -90) AS s, coalesce(box[3], 180) AS e,
             coalesce(box[4], 90) AS n FROM track_rules WHERE active)
SELECT r.rule_id, t.post_id, t.ts FROM t JOIN r ON t.lat BETWEEN r.s AND r.n AND t.lng BETWEEN r.w AND r.e
WHERE NOT EXISTS (SELECT 1 FROM kw2 WHERE kw2.rule_id = r.rule_id)
   OR EXISTS (SELECT 1 FROM kw2 WHERE kw2.rule_id = r.rule_id AND coalesce(list_has_all(t.toks, kw2.words), false))"""

RULE_WINDOW_COUNTS_SQL = "WITH " + RULE_MATCHES_SQL.replace("\nSELECT r.rule_id, t.post_id, t.ts FROM", ",\nm AS (SELECT r.rule_id, t.post_id, t.ts, t.ms, t.cell_lat, t.cell_lng FROM", 1) + """),
w AS (SELECT rule_id, unnest(range((ms // 2000 + 1) * 2000, ms + 5001, 2000)) AS e, cell_lat, cell_lng FROM m)
SELECT rule_id, make_timestamp(e * 1000) AS window_end, count(*) AS n_posts, count(DISTINCT (cell_lat, cell_lng)) AS n_cells
FROM w GROUP BY rule_id, e"""
RULE_MATCHES_SQL = "WITH " + RULE_MATCHES_SQL
