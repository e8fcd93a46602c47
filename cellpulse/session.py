"""Session settings and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write below the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Joins on keys that include a side's hash-partitioning keys reuse that partitioning.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cellpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, AQE on and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A
    local-mode session without one gets a fresh private folder; a cluster
    session without one is an error, since machine-local folders do not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cellpulse-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of one job.

    The folder is not created: writers create it, so a first write into it
    never finds anything to replace.
    """
    root = checkpoint_root(spark)
    return f"{root}/cellpulse/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder that the whole cluster shares, and read it back.

    This cuts the lineage in a way that survives the loss of an executor. Rows stored ``by`` a column are in
    buckets of its values: grouping and joining them by it then takes no shuffle.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    if by is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    table = f"cellpulse_{uuid.uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), by).saveAsTable(table, path=path, format="parquet")
    rows = spark.table(table)  # knows its files and buckets, so that the catalog's entry can go
    spark.sql(f"DROP TABLE {table}")
    return rows
