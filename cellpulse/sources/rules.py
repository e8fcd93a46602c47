"""Keyword-and-area subscriptions (track rules)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellpulse.functions.text import tokens

TRACK_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("box", T.ArrayType(T.DoubleType())),
    T.StructField("active", T.BooleanType()),
])


def read_track_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACK_RULES_SCHEMA).parquet(path)


def rule_keywords(rules: DataFrame) -> DataFrame:
    """One row per active rule and usable keyword: rule_id, kw_id, words.

    A keyword is one comma-separated entry reduced to its tokens; entries
    without tokens are dropped. Rules left without keywords give no row.
    """
    active = rules.filter(F.col("active"))
    entries = active.select("rule_id", F.posexplode(F.split(F.col("keywords"), ",")).alias("kw_id", "entry"))
    return (entries.select("rule_id", "kw_id", F.array_distinct(tokens("entry")).alias("words"))
            .filter(F.size("words") > 0))
