"""A table of each live cell's latest summary, merged batch by batch.

The table is a change log by cell. An update inserts or replaces its cell, a tombstone deletes it. A batch's rows
apply in (ts, tombstone before update, post_id) order, so only the last one of each cell is logged. A batch that is
stored already is skipped, so a later run goes on where an earlier one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.time import utc_day
from cellpulse.sinks import changelog

CELL = ["cell_lat", "cell_lng"]
STATE_SCHEMA = ("cell_lat long, cell_lng long, ts timestamp, post_id long, n long, avg_lat double, avg_lng double, "
                "text string")


def last_row_per_cell(batch: DataFrame) -> DataFrame:
    """The row of each cell that applies last within a batch."""
    order = F.struct("ts", (F.col("kind") == "update").alias("is_update"), F.coalesce("post_id", F.lit(-1)).alias("pid"),
                     *[F.col(c) for c in ["kind", "post_id", "n", "avg_lat", "avg_lng", "text"]])
    last = batch.groupBy("cell_lat", "cell_lng").agg(F.max(order).alias("o"))
    return last.select("cell_lat", "cell_lng", "o.kind", "o.ts", "o.post_id", "o.n", "o.avg_lat", "o.avg_lng", "o.text")


def merge_batch(batch: DataFrame, root: str, batch_id: int) -> bool:
    """Apply one batch of summaries to the table; False if it is stored already."""
    change = F.when(F.col("kind") == "update", "upsert").otherwise(changelog.DELETE)
    return changelog.append_changes(last_row_per_cell(batch).withColumn("change", change).drop("kind"), root, batch_id)


def merge_days(summaries: DataFrame, root: str) -> DataFrame:
    """Merge summaries into the table one UTC day at a time, in day order, and return the table.

    ``summaries`` should be stored by the caller, since every batch filters them.
    """
    day = F.unix_date(utc_day("ts"))
    for (number,) in summaries.select(day.alias("day")).distinct().orderBy("day").collect():
        merge_batch(summaries.where(day == number), root, number)
    return changelog.read_table(summaries.sparkSession, root, STATE_SCHEMA, CELL)


# Oracle SQL (DuckDB): with rows applied in (ts, tombstone first, post_id)
# order across the day batches, each cell's final row is its last row.
def upsert_cell_state_sql(summaries_sql_cte: str, at: str = "2026-03-15 20:00:00") -> str:
    return f"""WITH {summaries_sql_cte},
s AS (SELECT * FROM summ WHERE ts <= TIMESTAMP '{at}'),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lng
                ORDER BY ts DESC, (kind = 'update') DESC, coalesce(post_id, -1) DESC) = 1)
SELECT cell_lat, cell_lng, ts, post_id, n, avg_lat, avg_lng, text FROM l WHERE kind = 'update'"""
