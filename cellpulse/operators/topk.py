"""Exact top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SHARDS = 64


def top_k(df: DataFrame, group_cols: list[str], order_cols: list, k: int, shard_cols: list[str],
          shards: int = DEFAULT_SHARDS, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, numbered 1..k in ``rank_col``.

    Rows are first ranked inside (group, hash(shard_cols) mod shards) and cut to
    k, then the at most shards x k survivors of each group are ranked again.
    The union of per-shard top-k sets holds the group's top k, so the result is
    exact, and a large group is spread over ``shards`` tasks.
    """
    shard = F.pmod(F.hash(*shard_cols), F.lit(shards))
    first = Window.partitionBy(*group_cols, "_shard").orderBy(*order_cols)
    cut = (df.withColumn("_shard", shard).withColumn("_r", F.row_number().over(first))
           .filter(F.col("_r") <= k).drop("_r", "_shard"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (cut.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k))
