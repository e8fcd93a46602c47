"""Mix sources to target weights, counted in words.

Every document gets a random key from a hash of its id. The key range is cut into slices, small enough
for one task each; the words of a source's slices, summed in order, tell where its budget ends, and only
within a slice are documents summed one by one. No source is ever gathered or sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.common import WORD_PATTERN
from cellpulse.session import stored

DOCS_PER_SLICE = 5_000
SEED = 7


def word_count(text: Column) -> Column:
    """Words in a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_epochs: float) -> DataFrame:
    """Add each source's target to ``sizes`` (source, source_size: one row a source).

    Sources in code-point order, null last, take the ``weights`` in turn and split ``share`` times all
    words by them. A source stops at ``max_epochs`` times its own words; what it cannot take goes to
    the others by weight. Filling all sources to one common level per weight gives just that: a source
    whose limit lies below the level stops there.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", turn.cast("double")).withColumns(
        {"limit": F.col("source_size") * F.lit(float(max_epochs)), "total": F.sum("source_size").over(Window.partitionBy()) * F.lit(share)})
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    until = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("limit").over(until), F.lit(0.0))
    weight_left = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(until), F.lit(0.0))
    # The level if all sources with a smaller limit per weight stop at theirs. It rises until the first
    # source that stays within its limit, and falls from there on.
    level = F.max("level").over(Window.partitionBy())
    return rows.withColumn("level", left / weight_left).select(
        "source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes.

    Returns (doc_id, text_key, source, size, source_size, target, taken), one row per input row. A source gives all
    its words as often as they fit its target, then those of the documents with the smallest keys; the
    last of these gives only the words still missing, so that each source meets its target to the word.
    Reruns agree. Null and empty texts have size 0 and give nothing. Rows that repeat count as often as
    they occur; they are told apart by an arbitrary but harmless order.
    """
    text_key = F.xxhash64("text")
    key = F.xxhash64(F.lit(SEED), F.col("doc_id"), text_key)
    sized = stored(docs.select("doc_id", text_key.alias("text_key"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                               key.alias("key")), "sizes")
    slices = max(1, sized.count() // DOCS_PER_SLICE)
    # The position of the key within its 64-bit range, as a slice number.
    sized = sized.withColumn("slice", F.floor((F.shiftrightunsigned("key", 33) * F.lit(slices)) / F.lit(1 << 31)).cast("long"))
    totals = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    in_order = Window.partitionBy("source").orderBy("slice")
    starts = totals.select(F.col("source").alias("of"), F.col("slice").alias("at"),
                           (F.sum("words").over(in_order) - F.col("words")).alias("before"))
    budgets = targets.withColumnRenamed("source", "budget_of")
    starts = starts.join(budgets, F.col("of").eqNullSafe(F.col("budget_of")))
    rows = sized.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    within = Window.partitionBy("source", "slice").orderBy(F.shiftrightunsigned("key", 33), "key", "doc_id", "size")
    before = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target")).cast("long") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least("size", rest - before))
    return rows.select("doc_id", "text_key", "source", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, **settings) -> DataFrame:
    """Repeat or drop whole documents as the mix takes them; columns stay as they are.

    The document at which a budget ends counts whole if at least half of it is taken. A document without
    words is kept once: it takes nothing from any budget. Rows with different texts are documents of their own, even if
    their doc_id is null or repeats.
    """
    copies = mix_sources(docs, **settings).groupBy(F.struct("doc_id", "text_key").alias("_key")).agg(
        F.max(F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")))).cast("int").alias("_copies"))
    keyed = docs.withColumn("_of", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return keyed.join(copies.where("_copies > 0"), F.col("_of") == F.col("_key")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
