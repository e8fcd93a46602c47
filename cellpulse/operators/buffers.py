"""Per-cell six-second buffers, their summaries and the expiry notices.

A cell keeps a buffer of the posts inserted in the last six
seconds (whole seconds of age greater than 5 evict, so an entry lives 6000 ms).
Each insert publishes a summary of the buffer; a cell that empties publishes
one zero summary (a tombstone) and is forgotten.

Here the buffer is a trailing range frame. Rows are cut into time buckets of
``bucket_ms`` per cell; a row also joins the next bucket when it is in the last
six seconds of its own (history for the next bucket's buffers) and the previous
bucket when it is in the first six seconds (future for the previous bucket's
expiry check). One shuffle on (cell, bucket) and one sort then give every
buffer and tombstone, and no group holds more than one bucket plus twelve
seconds of one cell, however busy that cell is.

Rows to buffer carry ``ins_ms`` (insert time in epoch ms), ``ord`` (a struct
that orders rows inserted in the same millisecond) and the post fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.time import LIFETIME_MS, millis, utc_instant
from cellpulse.sources.statuses import LOCATED_SQL_CTE

# Default bucket: one minute. Context rows add 2 x 6 s / 60 s = 20% to the shuffle.
BUCKET_MS = 60_000

CELL = ["cell_lat", "cell_lng"]
ELEMENT_FIELDS = ["ts", "post_id", "lat", "lng", "text"]

SUMMARY_COLUMNS = ["kind", "ts", "post_id", "cell_lat", "cell_lng", "n", "avg_lat", "avg_lng", "text"]


def element_fields(rows: DataFrame) -> list[str]:
    """The post fields that ``rows`` carry into buffers; jobs that need no text read none."""
    return [f for f in ELEMENT_FIELDS if f in rows.columns]


def once_rows(cells: DataFrame) -> DataFrame:
    """Each located post inserted once, at its own time, ordered by (ts, post_id)."""
    return cells.select("*", millis("ts").alias("ins_ms"),
                        F.struct("ts", "post_id").alias("ord"), F.col("ts").alias("ins_ts"))


def windowed_rows(deliveries: DataFrame) -> DataFrame:
    """Each windowed delivery inserted at its window end, ordered by (window_end, ts, post_id)."""
    return deliveries.select("*", millis("window_end").alias("ins_ms"),
                             F.struct("ts", "post_id").alias("ord"),
                             F.col("window_end").alias("ins_ts"))


def spread_rows(rows: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS,
                dedupe: bool = False, by: list[str] = CELL, carry: list[str] | None = None) -> DataFrame:
    """Rows placed in their (cell, bucket) partitions, with context copies for the neighbours.

    role 0 marks the row's own bucket, -1 a history copy in the next bucket and
    1 a future copy in the previous one. The result is hash-partitioned on
    (cell_lat, cell_lng, bucket). Rows should arrive deduplicated (the jobs
    drop replays with a map-side partial aggregation first); ``dedupe`` also
    drops exact repeats inside the partitions, which suits inputs with few
    copies per row, since every copy of a row reaches the same task. Buffers can be kept ``by`` more
    than the cell, and rows can ``carry`` further columns.
    """
    if bucket_ms < lifetime_ms:
        raise ValueError("bucket_ms must be at least the lifetime")
    bucket = F.floor(F.col("ins_ms") / F.lit(bucket_ms))
    offset = F.col("ins_ms") - bucket * F.lit(bucket_ms)
    roles = F.array(
        F.struct(bucket.alias("bucket"), F.lit(0).alias("role")),
        F.when(offset >= F.lit(bucket_ms - lifetime_ms), F.struct((bucket + 1).alias("bucket"), F.lit(-1).alias("role"))),
        F.when(offset < F.lit(lifetime_ms), F.struct((bucket - 1).alias("bucket"), F.lit(1).alias("role"))),
    )
    fields = element_fields(rows)
    keep = [*by, "ins_ms", "ins_ts", "ord", *fields, *(carry or [])]
    spread = (rows.select(*keep, F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("r"))
              .select(*keep, F.col("r.bucket").alias("bucket"), F.col("r.role").alias("role")))
    spread = spread.repartition(*by, "bucket")
    if dedupe:
        # Copies share cell, bucket and role, so they meet in the same partition and a hash
        # aggregation there drops them without another shuffle; doubles ride along with first().
        spread = (spread.groupBy("cell_lat", "cell_lng", "bucket", "role", "ins_ms", "ord", "ins_ts",
                                 *[f for f in fields if f not in ("lat", "lng")])
                  .agg(F.first("lat").alias("lat"), F.first("lng").alias("lng")))
    return spread


def frame_buffers(spread: DataFrame, extra: list[str] | None = None, lifetime_ms: int = LIFETIME_MS,
                  by: list[str] = CELL) -> DataFrame:
    """Buffers and tombstone flags of the own-bucket rows of spread rows.

    ``extra`` names further per-row columns carried into every buffer element.
    """
    extra, fields = extra or [], element_fields(spread)
    keep = [*by, "ins_ms", "ins_ts", "ord", *fields]
    w = Window.partitionBy(*by, "bucket").orderBy("ins_ms")
    elem = F.struct("ins_ms", "ord", *fields, *extra)
    framed = spread.select(
        *keep, "role",
        F.collect_list(elem).over(w.rangeBetween(-(lifetime_ms - 1), 0)).alias("back"),
        F.max(F.struct("ins_ms", "ord")).over(w.rangeBetween(0, lifetime_ms - 1)).alias("last_ahead"),
    ).filter(F.col("role") == 0)
    me_ms, me_ord = F.col("ins_ms"), F.col("ord")
    buffer = F.sort_array(
        F.filter("back", lambda x: (x["ins_ms"] < me_ms) | (x["ord"] <= me_ord)), asc=False)
    return framed.select(*keep, buffer.alias("buffer"),
                         (F.col("last_ahead") == F.struct("ins_ms", "ord")).alias("tombstone"))


def buffer_rows(rows: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS,
                dedupe: bool = False) -> DataFrame:
    """Per inserted row: its cell buffer (newest first) and whether a tombstone follows it.

    Output: cell_lat, cell_lng, ins_ms, ins_ts, ord, post fields, ``buffer``
    (array of (ins_ms, ord, ts, post_id, lat, lng, text) newest first, the row
    itself first) and ``tombstone`` (no later insert within ``lifetime_ms``).
    With ``dedupe``, exact repeats of a row are also dropped inside the shuffle.
    """
    return frame_buffers(spread_rows(rows, lifetime_ms, bucket_ms, dedupe), lifetime_ms=lifetime_ms)


def buffer_sizes(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per located post: the size of its cell buffer, without building the buffer.

    Output: the post's columns, ``ins_ms``, ``ord``, ``n`` (posts in the buffer), ``tombstone``, and
    ``chars`` (characters of the combined text) where ``cells`` has texts. All are running totals less
    what has expired, so a task's memory does not grow with a cell's post rate.
    """
    spread = spread_rows(once_rows(cells), lifetime_ms, bucket_ms)
    bucket = Window.partitionBy("cell_lat", "cell_lng", "bucket")
    so_far = bucket.orderBy("ins_ms", "ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expired = bucket.orderBy("ins_ms").rangeBetween(Window.unboundedPreceding, -lifetime_ms)
    ahead = F.lead("ins_ms").over(bucket.orderBy("ins_ms", "ord"))
    totals = {"n": F.lit(1)}
    if "text" in cells.columns:
        totals["chars"] = 1 + F.coalesce(F.length("text"), F.lit(0))
    sizes = [(F.sum(x).over(so_far) - F.coalesce(F.sum(x).over(expired), F.lit(0))).alias(name) for name, x in totals.items()]
    return spread.select("*", *sizes, F.coalesce(ahead - F.col("ins_ms") >= lifetime_ms, F.lit(True)).alias("tombstone")).filter(
        F.col("role") == 0)


def _sum_field(buffer, field: str):
    return F.aggregate(buffer, F.lit(0.0), lambda acc, x: acc + x[field])


def buffer_text(buffer) -> F.Column:
    """Texts of a buffer newest first, each preceded by one space; null text counts as ''."""
    return F.array_join(F.transform(buffer, lambda x: F.concat(F.lit(" "), F.coalesce(x["text"], F.lit("")))), "")


def with_centre(buffered: DataFrame) -> DataFrame:
    """Add n, avg_lat and avg_lng, summed newest first, which fixes the last digits."""
    b = F.col("buffer")
    n = F.size(b)
    return buffered.select("*", n.cast("bigint").alias("n"), (_sum_field(b, "lat") / n).alias("avg_lat"),
                           (_sum_field(b, "lng") / n).alias("avg_lng"))


def with_stats(buffered: DataFrame) -> DataFrame:
    """Add n, avg_lat, avg_lng and text."""
    return with_centre(buffered).withColumn("summary_text", buffer_text(F.col("buffer")))


def summaries_from_buffers(buffered: DataFrame, lifetime_ms: int = LIFETIME_MS) -> DataFrame:
    """Update rows and tombstone rows in one pass over the buffered rows."""
    stats = with_stats(buffered)
    update = F.struct(F.lit("update").alias("kind"), F.col("ins_ts").alias("ts"),
                      F.col("post_id").alias("post_id"), F.col("n").alias("n"),
                      F.col("avg_lat").alias("avg_lat"), F.col("avg_lng").alias("avg_lng"),
                      F.col("summary_text").alias("text"))
    tomb = F.struct(F.lit("tombstone").alias("kind"),
                    F.timestamp_millis(F.col("ins_ms") + F.lit(lifetime_ms)).alias("ts"),
                    F.lit(None).cast("bigint").alias("post_id"), F.lit(0).cast("bigint").alias("n"),
                    F.lit(0.0).alias("avg_lat"), F.lit(0.0).alias("avg_lng"), F.lit("").alias("text"))
    out = F.when(F.col("tombstone"), F.array(update, tomb)).otherwise(F.array(update))
    return (stats.select("cell_lat", "cell_lng", F.explode(out).alias("s"))
            .select("s.kind", "s.ts", "s.post_id", "cell_lat", "cell_lng", "s.n",
                    "s.avg_lat", "s.avg_lng", "s.text"))


def cell_buffers(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Buffered rows of located posts (deduplicated), each delivered once at its own time."""
    return buffer_rows(once_rows(cells), lifetime_ms, bucket_ms)


def cell_buffer(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per located post: its cell buffer at arrival, newest first, the post itself first."""
    b = cell_buffers(cells, lifetime_ms, bucket_ms)
    return b.select("post_id", "ts", "cell_lat", "cell_lng",
                    F.transform("buffer", lambda x: F.struct(*[x[f].alias(f) for f in ELEMENT_FIELDS])).alias("buffer"))


def cell_summaries(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Updates (one per located post) and tombstones (one per emptied buffer), unclassified."""
    return summaries_from_buffers(cell_buffers(cells, lifetime_ms, bucket_ms), lifetime_ms)


def windowed_summaries(deliveries: DataFrame, lifetime_ms: int = LIFETIME_MS,
                       bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Summaries under repeated delivery: every windowed copy is inserted at its window end."""
    return summaries_from_buffers(buffer_rows(windowed_rows(deliveries), lifetime_ms, bucket_ms), lifetime_ms)


def cell_tombstones(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per emptied buffer: cell, tombstone time and the last post before it."""
    b = buffer_sizes(cells, lifetime_ms, bucket_ms).filter("tombstone")
    return b.select("cell_lat", "cell_lng", F.timestamp_millis(F.col("ins_ms") + F.lit(lifetime_ms)).alias("ts"),
                    F.col("post_id").alias("last_post_id"))


def cell_centroid(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    s = with_centre(cell_buffers(cells, lifetime_ms, bucket_ms))
    return s.select("post_id", "cell_lat", "cell_lng", "n", "avg_lat", "avg_lng")


def cell_text(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    b = cell_buffers(cells, lifetime_ms, bucket_ms)
    return b.select("post_id", buffer_text(F.col("buffer")).alias("text"))


def may_be_live(at, lifetime_ms: int = LIFETIME_MS) -> F.Column:
    """A range on ts that holds every post live at instant ``at``, and that a table scan can use."""
    instant = utc_instant(at)
    return F.col("ts").between(instant - F.expr(f"INTERVAL '{lifetime_ms / 1000}' SECOND"), instant + F.expr("INTERVAL '0.001' SECOND"))


def expire_posts(cells: DataFrame, at, lifetime_ms: int = LIFETIME_MS) -> DataFrame:
    """Located posts still live at instant ``at``: 0 <= at - ts <= lifetime - 1 ms."""
    at_ms = millis(utc_instant(at))
    age = at_ms - millis("ts")
    return (cells.select("post_id", "ts", "cell_lat", "cell_lng", age.alias("age_ms"))
            .filter((F.col("age_ms") >= 0) & (F.col("age_ms") <= lifetime_ms - 1)))


def drop_origin_cells(summaries: DataFrame) -> DataFrame:
    """Drop non-empty summaries centred exactly on (0, 0); tombstones always pass."""
    origin = (F.col("n") > 0) & (F.col("avg_lat") == 0.0) & (F.col("avg_lng") == 0.0)
    return summaries.filter(~origin)


def capped_cell_buffer(cells: DataFrame, k: int, lifetime_ms: int = LIFETIME_MS,
                       bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Summaries over the newest ``k`` entries of each buffer, the guard for hot cells."""
    b = cell_buffers(cells, lifetime_ms, bucket_ms)
    capped = b.select("*", F.size("buffer").cast("bigint").alias("n_full"),
                      F.slice("buffer", 1, k).alias("capped"))
    c = F.col("capped")
    n = F.size(c)
    return capped.select("post_id", "ts", "cell_lat", "cell_lng", n.cast("bigint").alias("n"), "n_full",
                         (_sum_field(c, "lat") / n).alias("avg_lat"), (_sum_field(c, "lng") / n).alias("avg_lng"),
                         buffer_text(c).alias("text"))


def max_buffer_per_cell(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per cell: largest buffer, updates, tombstones and longest combined text in characters."""
    return (buffer_sizes(cells, lifetime_ms, bucket_ms)
            .groupBy("cell_lat", "cell_lng")
            .agg(F.max("n").cast("bigint").alias("max_n"), F.count("*").alias("n_updates"),
                 F.count(F.when(F.col("tombstone"), 1)).alias("n_tombstones"),
                 F.max("chars").cast("bigint").alias("max_text_chars")))


def last_summary_per_slide(summaries: DataFrame, slide_s: int = 2) -> DataFrame:
    """Each cell's last update in every slide [E - slide, E), E a multiple of the slide."""
    from cellpulse.functions.time import slide_end
    upd = summaries.filter(F.col("kind") == "update")
    last = (upd.groupBy(slide_end("ts", slide_s).alias("slide_end"), "cell_lat", "cell_lng")
            .agg(F.max(F.struct("ts", "post_id", "n", "avg_lat", "avg_lng", "text")).alias("s")))
    return last.select("slide_end", "cell_lat", "cell_lng", "s.post_id", "s.ts", "s.n",
                       "s.avg_lat", "s.avg_lng", "s.text")


def cell_activity_runs(cells: DataFrame, lifetime_ms: int = LIFETIME_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Runs of continuous activity per cell, from first post to its tombstone.

    A run starts at a post whose buffer holds only itself and ends at a post
    followed by a tombstone. Runs can span many buckets, so posts are first
    reduced to segments per (cell, bucket); only segments, whose number grows
    with time and not with the post rate, are then ordered per cell.
    """
    b = buffer_sizes(cells, lifetime_ms, bucket_ms)
    in_bucket = Window.partitionBy("cell_lat", "cell_lng", "bucket").orderBy("ins_ms", "ord") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segs = (b.withColumn("seg", F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).over(in_bucket))
            .groupBy("cell_lat", "cell_lng", "bucket", "seg")
            .agg(F.min(F.when(F.col("n") == 1, F.col("ins_ms"))).alias("start_ms"),
                 F.count("*").alias("n_posts"), F.max("n").alias("max_n"),
                 F.max(F.when(F.col("tombstone"), F.col("ins_ms"))).alias("end_ms")))
    per_cell = Window.partitionBy("cell_lat", "cell_lng").orderBy("bucket", "seg") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = segs.withColumn("run_start_ms", F.max("start_ms").over(per_cell))
    return (runs.groupBy("cell_lat", "cell_lng", "run_start_ms")
            .agg(F.sum("n_posts").cast("bigint").alias("n_posts"), F.max("max_n").cast("bigint").alias("max_n"),
                 F.max("end_ms").alias("end_ms"))
            .select("cell_lat", "cell_lng", F.timestamp_millis("run_start_ms").alias("run_start"),
                    F.timestamp_millis(F.col("end_ms") + F.lit(lifetime_ms)).alias("run_end"),
                    "n_posts", "max_n"))


# Oracle SQL (DuckDB): buffers as a self-join of located posts, tombstones
# from lead(); independent of the bucketed plan above.

BUFFER_SQL_CTE = LOCATED_SQL_CTE + """,
buf AS (SELECT a.post_id, a.ts, a.ms, a.cell_lat, a.cell_lng, b.ms AS bms, b.post_id AS bpid, b.ts AS bts,
               b.lat AS blat, b.lng AS blng, b.text AS btext
        FROM loc a JOIN loc b ON a.cell_lat = b.cell_lat AND a.cell_lng = b.cell_lng
         AND b.ms > a.ms - 6000 AND b.ms <= a.ms AND (b.ms < a.ms OR b.post_id <= a.post_id)),
upd AS (SELECT 'update' AS kind, ts, post_id, cell_lat, cell_lng, count(*) AS n,
               list_reduce(list(blat ORDER BY bms DESC, bpid DESC), lambda x, y: x + y) / count(*) AS avg_lat,
               list_reduce(list(blng ORDER BY bms DESC, bpid DESC), lambda x, y: x + y) / count(*) AS avg_lng,
               string_agg(' ' || coalesce(btext, ''), '' ORDER BY bms DESC, bpid DESC) AS text,
               sum(1 + coalesce(length(btext), 0)) AS chars, any_value(ms) AS ms
        FROM buf GROUP BY ts, post_id, cell_lat, cell_lng),
nxt AS (SELECT *, lead(ms) OVER (PARTITION BY cell_lat, cell_lng ORDER BY ms, post_id) AS next_ms FROM loc),
tomb AS (SELECT 'tombstone' AS kind, make_timestamp((ms + 6000) * 1000) AS ts, NULL::BIGINT AS post_id,
                cell_lat, cell_lng, 0::BIGINT AS n, 0.0::DOUBLE AS avg_lat, 0.0::DOUBLE AS avg_lng, '' AS text,
                post_id AS last_post_id
         FROM nxt WHERE next_ms IS NULL OR next_ms >= ms + 6000),
summ AS (SELECT kind, ts, post_id, cell_lat, cell_lng, n, avg_lat, avg_lng, text FROM upd
         UNION ALL SELECT kind, ts, post_id, cell_lat, cell_lng, n, avg_lat, avg_lng, text FROM tomb)"""

CELL_SUMMARIES_SQL = f"WITH {BUFFER_SQL_CTE} SELECT * FROM summ"

DROP_ORIGIN_CELLS_SQL = f"""WITH {BUFFER_SQL_CTE}
SELECT * FROM summ WHERE NOT (n > 0 AND avg_lat = 0.0 AND avg_lng = 0.0)"""

CELL_BUFFER_SQL = f"""WITH {BUFFER_SQL_CTE}
SELECT post_id, ts, cell_lat, cell_lng,
       list({{'ts': bts, 'post_id': bpid, 'lat': blat, 'lng': blng, 'text': btext}} ORDER BY bms DESC, bpid DESC) AS buffer
FROM buf GROUP BY post_id, ts, cell_lat, cell_lng"""

CELL_TOMBSTONES_SQL = f"WITH {BUFFER_SQL_CTE} SELECT cell_lat, cell_lng, ts, last_post_id FROM tomb"

CELL_CENTROID_SQL = f"WITH {BUFFER_SQL_CTE} SELECT post_id, cell_lat, cell_lng, n, avg_lat, avg_lng FROM upd"

CELL_TEXT_SQL = f"WITH {BUFFER_SQL_CTE} SELECT post_id, text FROM upd"

EXPIRE_POSTS_SQL = f"""WITH {LOCATED_SQL_CTE}
SELECT post_id, ts, cell_lat, cell_lng, epoch_us(TIMESTAMP '2026-03-15 20:00:00') // 1000 - ms AS age_ms FROM loc
WHERE epoch_us(TIMESTAMP '2026-03-15 20:00:00') // 1000 - ms BETWEEN 0 AND 5999"""

MAX_BUFFER_PER_CELL_SQL = f"""WITH {BUFFER_SQL_CTE},
t AS (SELECT cell_lat, cell_lng, count(*) AS n_tombstones FROM tomb GROUP BY ALL)
SELECT u.cell_lat, u.cell_lng, max(n) AS max_n, count(*) AS n_updates, any_value(coalesce(t.n_tombstones, 0)) AS n_tombstones,
       max(chars)::BIGINT AS max_text_chars
FROM upd u LEFT JOIN t USING (cell_lat, cell_lng) GROUP BY u.cell_lat, u.cell_lng"""

CAPPED_CELL_BUFFER_SQL = f"""WITH {BUFFER_SQL_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY bms DESC, bpid DESC) AS rn,
             count(*) OVER (PARTITION BY post_id) AS n_full FROM buf)
SELECT post_id, ts, cell_lat, cell_lng, count(*) AS n, any_value(n_full) AS n_full,
       list_reduce(list(blat ORDER BY bms DESC, bpid DESC), lambda x, y: x + y) / count(*) AS avg_lat,
       list_reduce(list(blng ORDER BY bms DESC, bpid DESC), lambda x, y: x + y) / count(*) AS avg_lng,
       string_agg(' ' || coalesce(btext, ''), '' ORDER BY bms DESC, bpid DESC) AS text
FROM r WHERE rn <= 20 GROUP BY post_id, ts, cell_lat, cell_lng"""

LAST_SUMMARY_PER_SLIDE_SQL = f"""WITH {BUFFER_SQL_CTE}
SELECT make_timestamp((ms // 2000 + 1) * 2000 * 1000) AS slide_end, cell_lat, cell_lng, post_id, ts, n,
       avg_lat, avg_lng, text
FROM upd QUALIFY row_number() OVER (PARTITION BY ms // 2000, cell_lat, cell_lng ORDER BY ts DESC, post_id DESC) = 1"""

CELL_ACTIVITY_RUNS_SQL = f"""WITH {BUFFER_SQL_CTE},
r AS (SELECT u.*, lag(ms) OVER (PARTITION BY cell_lat, cell_lng ORDER BY ms, post_id) AS prev_ms FROM upd u),
s AS (SELECT *, sum(CASE WHEN prev_ms IS NULL OR ms - prev_ms >= 6000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY cell_lat, cell_lng ORDER BY ms, post_id ROWS UNBOUNDED PRECEDING) AS run FROM r)
SELECT cell_lat, cell_lng, make_timestamp(min(ms) * 1000) AS run_start, make_timestamp((max(ms) + 6000) * 1000) AS run_end,
       count(*) AS n_posts, max(n) AS max_n
FROM s GROUP BY cell_lat, cell_lng, run"""


