"""Crowds: located posts that are close in space and time, directly or through others.

Two posts are close when less than six seconds and at most one cell in each direction lie between them.
Posts of one cell and minute without a longer pause form a spell; they are close by themselves. Only spells,
whose number grows with time and not with the post rate, are compared with those of the neighbouring cells and
of the next minute, and connected into crowds.

A crowd's label is that of all its texts in a row. Both models add up over words and word pairs, so the texts
are never put together: posts give their own words and pairs, and neighbours in time the pair between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.exprs import explode_once
from cellpulse.functions.joins import sized_broadcast
from cellpulse.functions.text import tokens
from cellpulse.functions.time import LIFETIME_MS, millis
from cellpulse.operators.classify import label_outputs, model_table, sum_aggs, text_terms
from cellpulse.operators.components import connected_components
from cellpulse.session import stored
from cellpulse.sources.models import SentimentModel, TopicModel

MINUTE_MS = 60_000
SPELL = ["cell_lat", "cell_lng", "minute", "spell"]


def with_spells(cells: DataFrame, pause_ms: int = LIFETIME_MS) -> DataFrame:
    """Add ``ms``, ``minute`` and ``spell``: the number of pauses of ``pause_ms`` or more before a post in its cell and minute."""
    timed = cells.withColumn("ms", millis("ts")).withColumn("minute", F.expr(f"ms div {MINUTE_MS} - IF(ms % {MINUTE_MS} < 0, 1, 0)"))
    order = Window.partitionBy("cell_lat", "cell_lng", "minute").orderBy("ms")
    paused = timed.withColumn("paused", (F.col("ms") - F.lag("ms").over(order) >= pause_ms).cast("int"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return paused.withColumn("spell", F.coalesce(F.sum("paused").over(so_far), F.lit(0))).drop("paused")


def spell_links(spells: DataFrame, pause_ms: int = LIFETIME_MS) -> DataFrame:
    """Links (u, v) between spells (id, cell, minute, start_ms, end_ms) of equal or adjacent cells that are close in time.

    If less than a pause lies between two spells, so it does between two of their posts.
    """
    near = F.array(*[F.struct(F.lit(lat).alias("lat"), F.lit(lng).alias("lng"), F.lit(later).alias("later"))
                     for later in (0, 1) for lat in (-1, 0, 1) for lng in (-1, 0, 1) if later or (lat, lng) > (0, 0)])
    others = spells.select(F.col("id").alias("v"), "start_ms", "end_ms", F.explode(near).alias("o"), "cell_lat", "cell_lng", "minute").select(
        "v", F.col("start_ms").alias("v_start"), F.col("end_ms").alias("v_end"), (F.col("cell_lat") + F.col("o.lat")).alias("cell_lat"),
        (F.col("cell_lng") + F.col("o.lng")).alias("cell_lng"), (F.col("minute") + F.col("o.later")).alias("minute"))
    close = (F.col("start_ms") - F.col("v_end") < pause_ms) & (F.col("v_start") - F.col("end_ms") < pause_ms)
    return spells.join(others, ["cell_lat", "cell_lng", "minute"]).where(close).select(F.col("id").alias("u"), "v")


def _pairs_between(posts: DataFrame) -> DataFrame:
    """(event, term): the last word of each post with the first one of the next older post of its event that has words.

    Posts are ordered within minutes. Between minutes, only the oldest and newest post of each take part.
    """
    t = tokens("text")
    edges = posts.select("event", "minute", F.struct("ms", "post_id").alias("at"), F.get(t, F.lit(0)).alias("first"),
                         F.try_element_at(t, F.lit(-1)).alias("last")).where("first IS NOT NULL")
    pair = F.concat_ws(" ", "last", "before")
    within = edges.withColumn("before", F.lag("first").over(Window.partitionBy("event", "minute").orderBy("at"))).where("before IS NOT NULL")
    ends = edges.groupBy("event", "minute").agg(F.min(F.struct("at", "last"))["last"].alias("last"), F.max(F.struct("at", "first"))["first"].alias("first"))
    between = ends.withColumn("before", F.lag("first").over(Window.partitionBy("event").orderBy("minute"))).where("before IS NOT NULL")
    return within.select("event", pair.alias("_term")).unionByName(between.select("event", pair.alias("_term")))


def label_events(posts: DataFrame, topic: TopicModel, sentiment: SentimentModel) -> DataFrame:
    """(event, topic, sentiment) of the texts of each event's posts, newest first; posts carry ``event``, ``minute`` and ``ms``."""
    own = posts.select("event", explode_once(text_terms("text", topic, sentiment)).alias("_term"))
    terms = own.unionByName(_pairs_between(posts))
    model, n_rows = model_table(topic, sentiment)
    sums = terms.join(sized_broadcast(model, n_rows), "_term").groupBy("event").agg(*sum_aggs(topic, sentiment))
    events = posts.select("event").distinct().join(sums, "event", "left")
    labels = label_outputs(topic, sentiment, False, F.lit(True))
    return events.select("event", *labels).select("event", "topic", "sentiment")


def crowd_events(cells: DataFrame, topic: TopicModel, sentiment: SentimentModel, pause_ms: int = LIFETIME_MS) -> DataFrame:
    """One row per crowd of located posts (post_id, ts, text, user_id, cell_lat, cell_lng).

    Returns when and where it began (of several first cells the smallest), when it ended, its posts, users and
    cells, and the topic and sentiment of all its texts, newest first. A post that no other is close to is a crowd of one.
    """
    posts = stored(with_spells(cells.select("post_id", "ts", "text", "user_id", "cell_lat", "cell_lng"), pause_ms), "posts-in-spells")
    spells = posts.groupBy(*SPELL).agg(F.min("ms").alias("start_ms"), F.max("ms").alias("end_ms"), F.min("ts").alias("start_ts"),
                                       F.max("ts").alias("end_ts"), F.count("*").alias("n_posts"))
    spells = stored(spells.withColumn("id", F.monotonically_increasing_id()), "spells")
    crowds = connected_components(spell_links(spells, pause_ms))
    spells = stored(spells.join(crowds, spells["id"] == crowds["node"], "left").withColumn("event", F.coalesce("component", "id")), "spells-of-events")

    start = F.min(F.struct("start_ts", "cell_lat", "cell_lng"))
    per_cell = spells.groupBy("event", "cell_lat", "cell_lng").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                                                                  F.sum("n_posts").alias("n_posts"))
    sizes = per_cell.groupBy("event").agg(start.alias("start"), F.max("end_ts").alias("end_ts"), F.sum("n_posts").alias("n_posts"),
                                          F.count("*").alias("n_cells"))
    members = stored(posts.join(spells.select(*SPELL, "event"), SPELL).select("event", "minute", "ms", "post_id", "user_id", "text"), "posts-of-events")
    users = members.select("event", "user_id").distinct().groupBy("event").agg(F.count("user_id").alias("n_users"))
    return sizes.join(users, "event").join(label_events(members, topic, sentiment), "event").select(
        F.col("start.start_ts").alias("start_ts"), F.col("start.cell_lat").alias("start_cell_lat"), F.col("start.cell_lng").alias("start_cell_lng"),
        "end_ts", "n_posts", "n_users", "n_cells", "topic", "sentiment")
