"""Keep stored results right after posts are deleted.

A deleted post changes the summaries of its cell for the six seconds after it, and can move the notice that the
cell went quiet. So only the cells and minutes around deleted posts are summarised again, with and without them, and
what differs is merged into the stored summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.time import LIFETIME_MS, millis
from cellpulse.operators import buffers
from cellpulse.operators.classify import SUMMARY_KEY, classify_cells
from cellpulse.plans.feed import Models
from cellpulse.session import stored
from cellpulse.sinks import changelog

MINUTE_MS = 60_000
SUMMARY_SCHEMA = ("kind string, cell_lat long, cell_lng long, ts timestamp, post_id long, n long, avg_lat double, avg_lng double, "
                  "text string, topic string, sentiment string")
VALUES = ["n", "avg_lat", "avg_lng", "text"]


def _minute(ms) -> F.Column:
    return F.floor(ms / F.lit(MINUTE_MS))


def posts_around(cells: DataFrame, deleted: DataFrame, reach_ms: int = 2 * LIFETIME_MS) -> DataFrame:
    """The located posts in the cells and minutes within ``reach_ms`` of a deleted post.

    Summaries that a deleted post changes look back or ahead over one lifetime, from at most one lifetime away.
    """
    at = millis("ts")
    minutes = F.explode(F.sequence(_minute(at - reach_ms), _minute(at + reach_ms))).alias("minute")
    touched = cells.join(deleted, "post_id", "left_semi").select("cell_lat", "cell_lng", minutes).distinct()
    return cells.withColumn("minute", _minute(at)).join(touched, ["cell_lat", "cell_lng", "minute"], "left_semi").drop("minute")


def summary_corrections(cells: DataFrame, deleted: DataFrame, models: Models) -> DataFrame:
    """What the deletion of some posts (post_id) changes in the classified summaries of ``cells``.

    Returns change ('removed', 'added' or 'changed'), the summary's key, and its new values, null if it is removed.
    Ids that no post has change nothing.
    """
    around = stored(posts_around(cells, deleted), "posts-around-deleted")

    def summaries(posts: DataFrame) -> DataFrame:
        return buffers.drop_origin_cells(buffers.cell_summaries(posts))

    old = summaries(around).select(*SUMMARY_KEY, F.col("n").alias("old_n"))
    new = summaries(around.join(deleted, "post_id", "left_anti")).select(*SUMMARY_KEY, F.struct(*VALUES).alias("now"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*SUMMARY_KEY).agg(F.max("old_n").alias("old_n"), F.max("now").alias("now"))
    change = F.when(F.col("now").isNull(), "removed").when(F.col("old_n").isNull(), "added").when(F.col("old_n") != F.col("now.n"), "changed")
    differ = stored(both.select(change.alias("change"), *SUMMARY_KEY, "now.*").where("change IS NOT NULL"), "summary-changes")
    gone = F.col("change") == "removed"
    labelled = classify_cells(differ, models.topic, models.sentiment)
    return labelled.withColumns({c: F.when(~gone, F.col(c)) for c in ("topic", "sentiment")}).select(
        "change", "kind", "cell_lat", "cell_lng", "ts", "post_id", *VALUES, "topic", "sentiment")


def store_summaries(classified: DataFrame, table: str) -> bool:
    """Start a table of published summaries; False if it has been started."""
    return changelog.append_changes(buffers.drop_origin_cells(classified).withColumn("change", F.lit("insert")), table, 0)


def merge_corrections(corrections: DataFrame, table: str, version: int) -> bool:
    """Merge corrections into the stored summaries as one commit; False if that version is there already."""
    change = F.when(F.col("change") == "removed", changelog.DELETE).otherwise("upsert")
    return changelog.append_changes(corrections.withColumn("change", change), table, version)
