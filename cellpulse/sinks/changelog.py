"""Tables by key that keep every version: a log of changes, committed batch by batch.

A batch holds a row for each key that it inserts, updates or deletes, told apart by ``change``. Batches are
numbered in ascending order. Each is committed as a whole or not at all, and a number that is committed already is
skipped, so a later run can repeat or go on. The table at a version is each key's last row up to that batch. A
snapshot spares readers the batches before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.sinks import folder

DELETE = "delete"


def append_changes(changes: DataFrame, root: str, version: int) -> bool:
    """Commit one batch of changes (change and the table's columns); False if the version is committed already."""
    return folder.append_batch(changes, f"{root}/changes", version)


def read_changes(spark: SparkSession, root: str, columns: str) -> DataFrame:
    """All committed changes: ``version``, ``change`` and the table's ``columns``, given as a schema."""
    schema = f"change string, {columns}, batch_id int, attempt string"
    return folder.read_committed(spark, f"{root}/changes", schema).withColumnRenamed("batch_id", "version")


def last_version(spark: SparkSession, root: str) -> int | None:
    return folder.last_batch(spark, f"{root}/changes")


def read_table(spark: SparkSession, root: str, columns: str, keys: list[str], version: int | None = None) -> DataFrame:
    """The table after its last version, or after an earlier one."""
    past = F.lit(True) if version is None else F.col("version") <= version
    snapshots = folder.committed_batches(spark, f"{root}/snapshots").withColumnRenamed("batch_id", "version")
    base = snapshots.where(past).agg(F.max("version")).first()[0]
    rows = read_changes(spark, root, columns).where(past)
    if base is not None:
        schema = f"change string, {columns}, batch_id int, attempt string"
        kept = folder.read_committed(spark, f"{root}/snapshots", schema).withColumnRenamed("batch_id", "version")
        rows = rows.where(F.col("version") > base).unionByName(kept.where(F.col("version") == base))
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("version")))
    return rows.withColumn("_newest", newest).where((F.col("_newest") == 1) & (F.col("change") != DELETE)).drop("_newest", "change", "version")


def write_snapshot(spark: SparkSession, root: str, columns: str, keys: list[str]) -> None:
    """Store the table as it is, so that readers need no earlier changes. The changes stay readable."""
    version = last_version(spark, root)
    if version is not None:
        table = read_table(spark, root, columns, keys, version)
        folder.append_batch(table.withColumn("change", F.lit("insert")), f"{root}/snapshots", version)
