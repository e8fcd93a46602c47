"""The stored post stream and the post shape every other job uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE_TYPE = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

STATUSES_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("place", PLACE_TYPE),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("client", T.StringType()),
])

POST_COLUMNS = ["post_id", "ts", "lat", "lng", "text"]


def read_statuses(spark: SparkSession, path: str, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read statuses with the declared schema; a stream when ``stream`` is set."""
    if stream:
        reader = spark.readStream.schema(STATUSES_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(STATUSES_SCHEMA).parquet(path)


def dedupe_statuses(statuses: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per post_id. Replays are exact copies, so any copy will do.

    Batch: a hash aggregation keyed by every column except the coordinates,
    which are carried with first(), so values such as -0.0 stay as stored
    (grouping on a double would normalise it). On a stream, created_at joins
    the key (copies share it) so the state is dropped once the watermark passes.
    """
    if statuses.isStreaming:
        return (statuses.withWatermark("created_at", watermark or "7 days")
                .dropDuplicates(["post_id", "created_at"]))
    return dedupe_exact(statuses)


def dedupe_exact(df: DataFrame, key: str = "post_id") -> DataFrame:
    """Drop exact copies with a hash aggregation; double columns ride along with first()."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    keys = [c for c in df.columns if c not in doubles]
    if not doubles:
        return df.distinct()
    out = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in doubles])
    return out.select(*df.columns)


def to_posts(statuses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project deduplicated statuses to the post shape: post_id, ts, lat, lng, text."""
    cols = [F.col("post_id"), F.col("created_at").alias("ts"), F.col("lat"),
            F.col("lng"), F.col("text")]
    return statuses.select(*cols, *[F.col(c) for c in (extra or [])])


def read_posts(spark: SparkSession, path: str, stream: bool = False,
               extra: list[str] | None = None, watermark: str | None = None,
               columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Posts from the stored stream, each post_id once, ts = created_at.

    The same function serves batch reads and stream reads; text, coordinates
    and nulls are kept exactly as stored. Replays are exact copies, so a batch
    read drops them with a hash aggregation over the projected columns. A
    stream read sets the event-time watermark on ts (default delay 7 days) and
    deduplicates within it.

    A batch read can be limited to some ``columns`` and to the rows that meet
    ``where``. Both apply before replays are dropped, so that the scan skips
    the rest and the shuffle does not carry it.
    """
    raw = read_statuses(spark, path, stream)
    if stream:
        return stream_posts(raw, watermark, extra)
    posts = to_posts(raw, extra)
    if where is not None:
        posts = posts.filter(where)
    return dedupe_exact(posts.select(*(columns or posts.columns)))


def stream_posts(statuses: DataFrame, watermark: str | None = None, extra: list[str] | None = None) -> DataFrame:
    """Posts of a status stream: watermark on ts, replays dropped within the watermark."""
    return (to_posts(statuses, extra).withWatermark("ts", watermark or "7 days")
            .dropDuplicates(["post_id", "ts"]))


def write_deduplicated(statuses: DataFrame, out_path: str) -> None:
    """Write the deduplicated statuses table as Parquet to a new folder (fails if it exists)."""
    dedupe_statuses(statuses).write.mode("errorifexists").parquet(out_path)


# Oracle SQL (DuckDB, over tables registered as views under their names): the same results stated
# independently, used by the tests.
# Timestamps come out as naive UTC; cells use double products as the jobs do.
POSTS_SQL_CTE = """p AS (SELECT DISTINCT post_id, make_timestamp(epoch_us(created_at)) AS ts, lat, lng, text
           FROM statuses)"""

LOCATED_SQL_CTE = POSTS_SQL_CTE + """,
loc AS (SELECT *, epoch_us(ts) // 1000 AS ms, floor(lat * 10000)::BIGINT AS cell_lat,
               floor(lng * 10000)::BIGINT AS cell_lng
        FROM p WHERE lat IS NOT NULL AND lng IS NOT NULL
                 AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)"""

READ_POSTS_SQL = f"WITH {POSTS_SQL_CTE} SELECT post_id, ts, lat, lng, text FROM p"

DEDUPE_STATUSES_SQL = "SELECT DISTINCT * FROM statuses"
