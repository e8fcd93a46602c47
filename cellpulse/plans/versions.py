"""The post table with a version for every day of arrivals, each of which can be read again."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.time import utc_day, utc_instant
from cellpulse.sinks import changelog
from cellpulse.sources import feed

POST_SCHEMA = ("post_id long, ts timestamp, user_id long, lat double, lng double, text string, lang string, "
               "received_at timestamp")
EPOCH = date(1970, 1, 1)


def commit_day(records: DataFrame, table: str, day: date) -> bool:
    """Commit what the raw records received on ``day`` change; False if the day is stored already.

    New posts are inserted and posts named by a delete notice deleted. A notice is logged even if it names no stored
    post, so that the post stays out if it comes later.
    """
    version = (day - EPOCH).days
    spark = records.sparkSession
    received = records.where((F.col("received_at") >= utc_instant(str(day))) & (F.col("received_at") < utc_instant(str(day + timedelta(1)))))
    log = changelog.read_changes(spark, table, POST_SCHEMA).where(F.col("version") < version)
    notices = feed.delete_ids(received).join(log.where(F.col("change") == changelog.DELETE), "post_id", "left_anti")
    posts = feed.ingest_posts(received).join(log, "post_id", "left_anti").join(feed.delete_ids(received), "post_id", "left_anti")
    changes = posts.withColumn("change", F.lit("insert")).unionByName(notices.withColumn("change", F.lit(changelog.DELETE)), allowMissingColumns=True)
    return changelog.append_changes(changes, table, version)


def commit_days(records: DataFrame, table: str) -> None:
    """Commit all days that have records and that ``table`` lacks, in order."""
    last = changelog.last_version(records.sparkSession, table)
    days = records.select(utc_day("received_at").alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        if last is None or (day - EPOCH).days > last:
            commit_day(records, table, day)


def posts_at(spark: SparkSession, table: str, day: date | None = None) -> DataFrame:
    """The post table as it is, or as it was after ``day``."""
    return changelog.read_table(spark, table, POST_SCHEMA, ["post_id"], None if day is None else (day - EPOCH).days)


def post_changes(spark: SparkSession, table: str) -> DataFrame:
    """What each version inserted and deleted; notices that found no post are left out."""
    log = changelog.read_changes(spark, table, POST_SCHEMA).withColumn("version", F.date_from_unix_date("version"))
    inserted = log.where(F.col("change") == "insert")
    deleted = log.where(F.col("change") == changelog.DELETE).join(inserted, "post_id", "left_semi")
    return inserted.unionByName(deleted).select("version", "change", *[c.split()[0] for c in POST_SCHEMA.split(", ")])
