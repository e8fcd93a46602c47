"""The stored post table: raw stream records become posts, bad ones are set aside, batch by batch.

One commit holds all that a batch adds: its posts, its bad records, and how far it got in every feed partition. A run
that stops before the commit leaves nothing behind, and the next one starts from the stored offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.sinks import folder
from cellpulse.sources import feed

LOG_SCHEMA = ("post_id long, ts timestamp, user_id long, lat double, lng double, text string, lang string, received_at timestamp, "
              "feed_partition int, feed_offset long, value string, reason string, entry string, batch_id int, attempt string")
POSITION = ["received_at", "feed_partition", "feed_offset"]


def _log(spark: SparkSession, table: str, entry: str) -> DataFrame:
    return folder.read_committed(spark, table, LOG_SCHEMA).where(F.col("entry") == entry)


def new_records(records: DataFrame, table: str) -> DataFrame:
    """The records that lie beyond the offsets that ``table`` has stored for their feed partition."""
    stored = _log(records.sparkSession, table, "offset").groupBy("feed_partition").agg(F.max("feed_offset").alias("stored"))
    return records.join(stored, "feed_partition", "left").where("stored IS NULL OR feed_offset > stored").drop("stored")


def ingest_batch(records: DataFrame, table: str, batch_id: int) -> bool:
    """Add the posts of a batch of records to ``table`` as one commit; False if the batch is stored already.

    A post that the table has is only written again if its new record is the earlier one.
    """
    parsed = feed.classify_records(feed.distinct_records(records)).persist()
    try:
        posts = feed.status_rows(parsed).withColumn("position", F.struct(*POSITION))
        first = posts.groupBy("post_id").agg(F.min("position").alias("position"))
        known = _log(records.sparkSession, table, "post").groupBy("post_id").agg(F.min(F.struct(*POSITION)).alias("known"))
        added = posts.join(first, ["post_id", "position"]).join(known, "post_id", "left").where("known IS NULL OR position < known")
        bad = parsed.where(F.col("kind") == "bad").select("feed_partition", "feed_offset", "received_at", "value", "reason")
        reached = parsed.groupBy("feed_partition").agg(F.max("feed_offset").alias("feed_offset"))
        rows = added.drop("position", "known").withColumn("entry", F.lit("post"))
        for part, entry in ((bad, "bad"), (reached, "offset")):
            rows = rows.unionByName(part.withColumn("entry", F.lit(entry)), allowMissingColumns=True)
        return folder.append_batch(rows, table, batch_id, ["entry"])
    finally:
        parsed.unpersist()


def ingest_new(records: DataFrame, table: str) -> None:
    """Add what is new in ``records`` to ``table`` as its next batch."""
    last = folder.last_batch(records.sparkSession, table)
    ingest_batch(new_records(records, table), table, 0 if last is None else last + 1)


def stored_posts(spark: SparkSession, table: str) -> DataFrame:
    """The post table: one row per post id, from its earliest record."""
    return feed.earliest_per_post(_log(spark, table, "post"))


def stored_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Bad records as they came, with a reason."""
    return _log(spark, table, "bad").select("feed_partition", "feed_offset", "received_at", "value", "reason")
