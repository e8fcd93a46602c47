"""Arrival lateness against event time, to choose a watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.time import millis, utc_hour
from cellpulse.session import checkpoint_root


def late_statuses(statuses: DataFrame, delay_ms: int = 2000, slices: int | None = None) -> DataFrame:
    """Posts whose created_at is more than ``delay_ms`` behind the event-time front.

    The front M of a post is the largest created_at of the posts strictly
    before it in (received_at, post_id) order: a prefix maximum over the whole
    stream. The order is cut into contiguous slices by a range partition
    (sampled, so a burst is split like any other stretch); the maximum runs
    inside each slice, and a running maximum over the per-slice maxima, one
    row per slice, carries the front across slice boundaries. The cut is
    sampled, so the sliced rows are checkpointed before both steps read them.
    """
    spark = statuses.sparkSession
    checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = (statuses.select("post_id", "created_at", "received_at")
            .repartitionByRange(n, "received_at", "post_id")
            .withColumn("slice", F.spark_partition_id()).checkpoint())
    per_slice = rows.groupBy("slice").agg(F.max("created_at").alias("smax"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("slice", F.max("smax").over(before).alias("carry"))
    inside = Window.partitionBy("slice").orderBy("received_at", "post_id").rowsBetween(Window.unboundedPreceding, -1)
    fronts = rows.withColumn("inner", F.max("created_at").over(inside)).join(F.broadcast(carry), "slice")
    m = F.greatest(F.col("inner"), F.col("carry"))
    behind = millis(m) - millis("created_at")
    return (fronts.select("post_id", "created_at", "received_at", behind.alias("behind_ms"))
            .filter(F.col("behind_ms") > delay_ms))


def arrival_delay_quantiles(statuses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of created_at: posts, max and approximate p50/p90/p99 arrival delay (ms)."""
    delay = millis("received_at") - millis("created_at")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (statuses.groupBy(utc_hour("created_at").alias("hour"))
            .agg(F.count("*").alias("n"), F.max(delay).alias("max_ms"), q.alias("q"))
            .select("hour", "n", "max_ms", F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p90_ms"), F.col("q")[2].cast("bigint").alias("p99_ms")))


def buffer_size_quantiles(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of update time: updates, max and approximate p50/p90/p99 buffer size."""
    from cellpulse.functions.time import utc_day
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (updates.groupBy(utc_day("ts").alias("day"))
            .agg(F.count("*").alias("n_updates"), F.max("n").cast("bigint").alias("max_n"), q.alias("q"))
            .select("day", "n_updates", "max_n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


# Oracle SQL (DuckDB): the same results stated independently, used by the tests.
LATE_STATUSES_SQL = """WITH p AS (SELECT DISTINCT post_id, created_at, received_at FROM statuses),
m AS (SELECT *, max(created_at) OVER (ORDER BY received_at, post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front FROM p)
SELECT post_id, make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(received_at)) AS received_at,
       epoch_us(front) // 1000 - epoch_us(created_at) // 1000 AS behind_ms
FROM m WHERE epoch_us(front) // 1000 - epoch_us(created_at) // 1000 > 2000"""
