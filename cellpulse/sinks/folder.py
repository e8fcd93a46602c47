"""A durable folder sink for the feeds, one sub-folder per channel.

Every attempt at a batch appends its rows under its own attempt id
(``channel=<name>/batch_id=<id>/attempt=<uuid>``) and the batch is published by
a commit marker naming the attempt. Readers take only committed attempts, so a
retried or replayed batch adds no message twice, and nothing already written
is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Put a small file in place as a whole: a run that stops while writing leaves no marker."""
    folder, name = path.rsplit("/", 1)
    fs, draft = _hadoop_fs(spark, f"{folder}/_{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, _hadoop_fs(spark, path)[1]):
        raise RuntimeError(f"{path} was written by another run")


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, attempt) of every committed batch under root."""
    if not _exists(spark, f"{root}/_commits"):
        return spark.createDataFrame([], "batch_id int, attempt string")
    number = F.regexp_extract(F.input_file_name(), r"(\d+)$", 1).cast("int")
    return spark.read.text(f"{root}/_commits").select(number.alias("batch_id"), F.col("value").alias("attempt"))


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The highest id of the committed batches under root, if there is one."""
    return committed_batches(spark, root).agg(F.max("batch_id")).first()[0]


def append_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Append one batch under a fresh attempt id and commit it; False if already committed."""
    spark = df.sparkSession
    marker = f"{root}/_commits/{batch_id}"
    if _exists(spark, marker):
        return False
    attempt = uuid.uuid4().hex
    (df.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
     .write.mode("append").partitionBy(*(partition_by or []), "batch_id", "attempt").parquet(root))
    _write_marker(spark, marker, attempt)
    return True


FEED_SCHEMA = ("kind string, ts timestamp, post_id long, cell_lat long, cell_lng long, payload string, "
               "channel string, batch_id int, attempt string")


def read_committed(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Rows of the committed attempts under root. With a ``schema``, a folder without rows can be read, too."""
    if schema and not _exists(spark, root):
        return spark.createDataFrame([], schema).drop("attempt")
    df = (spark.read.schema(schema) if schema else spark.read).parquet(root)
    return df.join(committed_batches(spark, root), ["batch_id", "attempt"], "left_semi").drop("attempt")


def write_feed_batch(messages: DataFrame, root: str, batch_id: int,
                     client_factory: Callable[[], object] | None = None) -> bool:
    """Write one batch of messages to ``root/channel=<name>/...``; False if already committed.

    An optional ``client_factory`` builds one message client per partition (an object with
    ``publish(channel, payload)`` and ``close()``). Messages are sent from the committed batch, and a second marker
    tells that all were. So a run that stopped before sending is made good by its retry, and a batch that was sent is
    not sent again. Only a run that stopped while sending repeats messages.
    """
    written = append_batch(messages, root, batch_id, ["channel"])
    spark, sent = messages.sparkSession, f"{root}/_sent/{batch_id}"
    if client_factory is not None and not _exists(spark, sent):
        publish_partitions(read_committed(spark, root, FEED_SCHEMA).where(F.col("batch_id") == batch_id), client_factory)
        _write_marker(spark, sent, "")
    return written


def publish_partitions(messages: DataFrame, client_factory: Callable[[], object]) -> None:
    """Send messages through one client per partition, closed after use."""
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            for r in rows:
                client.publish(r["channel"], r["payload"])
        finally:
            client.close()
    messages.select("channel", "payload").foreachPartition(send)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Committed messages of the sink: channel, kind, ts, post_id, cell_lat, cell_lng, payload."""
    df = read_committed(spark, root, FEED_SCHEMA)
    return df.select("channel", "kind", "ts", "post_id", "cell_lat", "cell_lng", "payload")
