"""Remove lines that repeat an earlier line of the corpus, word for word or nearly so.

A line is a set of tokens, the hashes of its runs of five words; a shorter line is one run. Two lines
match from a Jaccard similarity of 0.8. Equal lines collapse first. The tokens of each remaining line
are ordered from rare to frequent. Lines that match must share one of their few rarest tokens, so only
those are joined, and positions and lengths rule out most pairs before all tokens are compared. A line
only needs one earlier match to go: all lines first meet the earliest line with the same rare token,
and only those left over meet the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.joins import sized_broadcast
from cellpulse.session import stored

SIMILARITY = "0.8BD"
SPACES = r"[\\x20\\x09-\\x0D]+"
BUCKETS = 1 << 16  # of tokens, whose frequencies give the order of tokens
PREFIX = f"size(t) - CAST(ceil({SIMILARITY} * size(t)) AS INT) + 1"
FITS = f"""least(n, e_n) >= {SIMILARITY} * greatest(n, e_n)
    AND (1 + least(n - place, e_n - e_place) - 1) * (1 + {SIMILARITY}) >= {SIMILARITY} * (n + e_n)"""


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, text) of every line that has a word; lines are numbered from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Replace each line's text by its tokens."""
    hashes = f"transform(filter(split(text, '{SPACES}'), w -> w <> ''), w -> xxhash64(w))"
    run = "xxhash64(w, get(h, i + 1), get(h, i + 2), get(h, i + 3), get(h, i + 4))"
    # The outer lambda names the hashes, so that they are computed once a line and not once a word.
    runs = f"transform(array({hashes}), h -> slice(transform(h, (w, i) -> {run}), 1, greatest(size(h) - 4, 1)))[0]"
    return lines.withColumn("tokens", F.expr(runs)).drop("text")


def _order(lines: DataFrame) -> str:
    """SQL for an array that gives each bucket of tokens the binary logarithm of its frequency."""
    tokens = _with_tokens(lines).select(F.explode("tokens").alias("token"))
    counts = dict(tokens.groupBy(F.pmod("token", F.lit(BUCKETS)).alias("bucket")).count().collect())
    return f"from_json('{[counts.get(b, 0).bit_length() for b in range(BUCKETS)]}', 'array<int>')"


def _rare_first(order: str) -> Column:
    """An array of a line's number of distinct tokens and then its rarest ones: any match must share one of them."""
    number = f"shiftleft(CAST({order}[CAST(pmod(t, {BUCKETS}) AS INT)] AS BIGINT), 56) | shiftrightunsigned(t, 8)"
    sorted_tokens = f"sort_array(array_distinct(transform(tokens, t -> {number})))"
    return F.expr(f"transform(array({sorted_tokens}), t -> concat(array(CAST(size(t) AS BIGINT)), slice(t, 1, {PREFIX})))[0]")


def _matching(pairs: DataFrame, lines: DataFrame, unique: DataFrame) -> DataFrame:
    """The later lines of ``pairs`` (id, e_id) whose tokens do match."""
    pairs = stored(pairs.distinct(), "line-pairs")
    needed = stored(unique.join(pairs.select("id").union(pairs.select("e_id")).distinct(), "id").select("id", "at"), "paired-lines")
    tokens = lines.join(sized_broadcast(needed, needed.count()), "at").select("id", "text").dropDuplicates(["id"])
    tokens = _with_tokens(tokens).selectExpr("id", "array_distinct(tokens) AS tokens")
    both = pairs.join(tokens, "id").join(tokens.selectExpr("id AS e_id", "tokens AS e_tokens"), "e_id")
    common = both.selectExpr("id", "size(tokens) + size(e_tokens) AS sizes", "size(array_intersect(tokens, e_tokens)) AS common")
    return common.where(f"common >= {SIMILARITY} * (sizes - common)").select("id").distinct()


def _numbered(lines: DataFrame) -> DataFrame:
    """The first of all equal lines (k1, k2, at), with an ``id`` that ascends in their order."""
    ordered = lines.groupBy("k1", "k2").agg(F.min("at").alias("at")).repartitionByRange("at").sortWithinPartitions("at")
    return stored(ordered.withColumn("id", F.monotonically_increasing_id()), "unique-lines")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that matches an earlier one: (doc_id, line, numbered from 0).

    Lines are in order of doc_id and position; a line goes if any earlier line matches it, whether
    that line itself stays or goes. Lines without a word never match. Rows that repeat a doc_id are
    one document. Lines are split anew where their words are needed, so that texts are neither sorted nor stored.
    """
    lines = _lines(docs.select("doc_id", "text").where("text IS NOT NULL")).select(F.struct("doc_id", "line").alias("at"), "text")
    keyed = lines.select("at", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))
    unique = _numbered(keyed)
    tokens = _with_tokens(lines).select("at", _rare_first(_order(lines)).alias("rarest"))
    rare = unique.select("id", "at").join(tokens, "at").select("id", F.get("rarest", F.lit(0)).cast("int").alias("n"), F.posexplode("rarest").alias("i", "token"))
    rare = rare.where("i > 0").select("id", "n", (F.col("i") - 1).alias("place"), "token")
    by_token = Window.partitionBy("token")
    shared = stored(rare.withColumns({"first": F.min(F.struct("id", "n", "place")).over(by_token), "lines": F.count("*").over(by_token)})
                    .where("lines > 1").drop("lines"), "rare-tokens")
    with_first = shared.selectExpr("id", "n", "place", "first.id AS e_id", "first.n AS e_n", "first.place AS e_place")
    matched = stored(_matching(with_first.where(f"e_id < id AND {FITS}").select("id", "e_id"), lines, unique), "matched-lines")
    earlier = shared.selectExpr("token", "id AS e_id", "n AS e_n", "place AS e_place", "first.id AS first_id").where("e_id <> first_id")
    left = shared.join(matched, "id", "left_anti").select("id", "n", "place", "token")
    others = left.join(earlier, "token").where(f"e_id < id AND {FITS}").select("id", "e_id")
    matched = matched.union(_matching(others, lines, unique)).select("id", F.lit(True).alias("near"))
    firsts = unique.withColumnRenamed("at", "first").join(matched, "id", "left")
    return keyed.join(firsts, ["k1", "k2"]).where("near OR at <> first").select("at.*").distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Take repeated lines out of the texts of ``docs``.

    Every row stays, with all its columns; ``text`` may become empty. Null texts stay null. Rows with different texts are
    documents of their own, even if their doc_id is null or repeats; rows that repeat both are one document.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    gone = repeated_lines(docs.select(key.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_key")).agg(F.collect_set("line").alias("_gone"))
    rest = F.expr("array_join(filter(split(text, '\\n'), (line, i) -> NOT array_contains(_gone, i)), '\\n')")
    return docs.withColumn("_of", key).join(gone, F.col("_of") == F.col("_key"), "left").withColumn(
        "text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest)).select(*docs.columns)
