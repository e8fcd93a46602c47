"""Raw stream records: parse, validate, set bad records aside, survive replays.

A record is a notice when its value is a JSON object with a 'delete' or
'limit' member, a status when it is a JSON object with an integer ``id`` and a
readable ``created_at``, and bad otherwise. Records repeated at the same
(feed_partition, feed_offset) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_FEED_SCHEMA = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The document schema. Coordinates and created_at are read as text, so numbers
# written as strings and epoch-ms numbers both survive parsing.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("geo", T.StructType([T.StructField("lat", T.StringType()),
                                       T.StructField("lng", T.StringType())])),
    T.StructField("lang", T.StringType()),
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])),
])

POST_TABLE_COLUMNS = ["post_id", "ts", "user_id", "lat", "lng", "text", "lang", "received_at"]

# Accepted created_at forms: 'Sun Mar 01 00:00:26 +0000 2026', ISO-8601 with
# milliseconds and 'Z', and epoch milliseconds.
CLASSIC_TIME = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
EPOCH_MS = r"^\d{1,15}$"


def read_status_feed(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    if stream:
        return spark.readStream.schema(STATUS_FEED_SCHEMA).parquet(path)
    return spark.read.schema(STATUS_FEED_SCHEMA).parquet(path)


def parse_created_at(s: Column, number: Column) -> Column:
    """The instant that a document's created_at names; ``number`` is its value if it was sent as a whole number."""
    classic = F.try_to_timestamp(F.substring(s, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    iso = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return (F.when(s.rlike(CLASSIC_TIME), classic)
            .when(s.rlike(ISO_TIME), iso)
            .when(s.rlike(EPOCH_MS), F.timestamp_millis(number)))


def classify_records(feed: DataFrame) -> DataFrame:
    """Parse every record once: adds ``doc`` (parsed), ``ts``, ``kind`` and ``reason``.

    kind is 'status', 'notice' or 'bad'; reason names what failed for bad
    records ('not_json_object', 'no_integer_id', 'bad_created_at').
    """
    keys = F.json_object_keys("value")
    doc = F.from_json("value", DOCUMENT_SCHEMA)
    parsed = feed.select("*", keys.alias("keys"), doc.alias("doc"))
    ts = parse_created_at(F.col("doc.created_at"), F.from_json("value", "created_at long")["created_at"])
    # The parsers stop at the end of the first value, so what follows it is looked for in an array around all.
    alone = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    is_object = F.col("keys").isNotNull() & F.coalesce(alone, F.lit(False)) & F.rtrim("value", F.lit(" \t\r\n")).endswith("}")
    notice = is_object & (F.array_contains("keys", "delete") | F.array_contains("keys", "limit"))
    reason = (F.when(~is_object, "not_json_object")
              .when(notice, None)
              .when(F.col("doc.id").isNull(), "no_integer_id")
              .when(ts.isNull(), "bad_created_at"))
    kind = F.when(notice, "notice").when(reason.isNull(), "status").otherwise("bad")
    return parsed.select("*", ts.alias("ts"), kind.alias("kind"), reason.alias("reason"))


def distinct_records(feed: DataFrame) -> DataFrame:
    """Records repeated at the same (feed_partition, feed_offset) are copies: keep one."""
    return feed.dropDuplicates(["feed_partition", "feed_offset"])


def status_rows(classified: DataFrame) -> DataFrame:
    """Candidate post rows of status records, with their record position for tie-breaks."""
    return classified.filter(F.col("kind") == "status").select(
        F.col("doc.id").alias("post_id"), "ts", F.col("doc.user.id").alias("user_id"),
        F.col("doc.geo.lat").try_cast("double").alias("lat"), F.col("doc.geo.lng").try_cast("double").alias("lng"),
        F.col("doc.text").alias("text"), F.col("doc.lang").alias("lang"), "received_at",
        "feed_partition", "feed_offset")


def earliest_per_post(rows: DataFrame) -> DataFrame:
    """One row per post_id: the record earliest by (received_at, feed_partition, feed_offset)."""
    order = F.struct("received_at", "feed_partition", "feed_offset",
                     *[c for c in POST_TABLE_COLUMNS if c not in ("post_id", "received_at")])
    best = rows.groupBy("post_id").agg(F.min(order).alias("b"))
    return best.select("post_id", "b.ts", "b.user_id", "b.lat", "b.lng", "b.text", "b.lang", "b.received_at")


def ingest_posts(feed: DataFrame) -> DataFrame:
    """The validated post table: one row per distinct status id."""
    return earliest_per_post(status_rows(classify_records(distinct_records(feed))))


def quarantine(feed: DataFrame) -> DataFrame:
    """Bad records as stored, with a reason code."""
    c = classify_records(distinct_records(feed))
    return c.filter(F.col("kind") == "bad").select("feed_partition", "feed_offset", "received_at", "value", "reason")


def delete_ids(feed: DataFrame) -> DataFrame:
    """Distinct ids named by delete notices."""
    c = classify_records(feed)
    return (c.filter((F.col("kind") == "notice") & F.col("doc.delete.status.id").isNotNull())
            .select(F.col("doc.delete.status.id").alias("post_id")).distinct())


def apply_deletes(post_table: DataFrame, deletes: DataFrame) -> DataFrame:
    """Posts not named by any delete notice; rerunning it changes nothing."""
    return post_table.join(deletes, "post_id", "left_anti")


def offset_audit(feed: DataFrame) -> DataFrame:
    """Per feed partition: records, distinct offsets, range, replays and gaps.

    Offsets are first counted per (partition, offset), so a partition's
    records spread over many tasks before the per-partition totals.
    """
    per_offset = feed.groupBy("feed_partition", "feed_offset").agg(F.count("*").alias("k"))
    totals = per_offset.groupBy("feed_partition").agg(
        F.sum("k").cast("bigint").alias("n_records"), F.count("*").alias("n_distinct"),
        F.min("feed_offset").alias("min_offset"), F.max("feed_offset").alias("max_offset"))
    return totals.select("*", (F.col("n_records") - F.col("n_distinct")).alias("n_replayed"),
                         (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("n_missing"))


# Oracle SQL (DuckDB): the same results stated independently, used by the tests.
FEED_OFFSET_AUDIT_SQL = """SELECT feed_partition, count(*) AS n_records, count(DISTINCT feed_offset) AS n_distinct,
       min(feed_offset) AS min_offset, max(feed_offset) AS max_offset,
       count(*) - count(DISTINCT feed_offset) AS n_replayed,
       max(feed_offset) - min(feed_offset) + 1 - count(DISTINCT feed_offset) AS n_missing
FROM status_feed GROUP BY feed_partition"""
