"""Tokenizer rules shared by the keyword filter and both classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellpulse.functions.exprs import bind

# A token is a maximal run of Unicode letters, digits, '_', '#' and '@' in lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}_#@]+"

# Stop words of the topic featurizer.
STOP_WORDS = ["the", "a", "an", "of", "in", "for", "by", "on"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(text) -> Column:
    """Tokens of the lower-cased text; null text gives null, empty text an empty array."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TOKEN_PATTERN), 0)


def topic_words(toks) -> Column:
    """Tokens without the stop words."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(_c(toks), lambda t: ~F.array_contains(stop, t))


def bigrams(toks) -> Column:
    """Adjacent token pairs joined by one space, in order; fewer than two tokens give []."""
    def pairs(t):
        return F.when(F.size(t) < 2, F.array().cast("array<string>")).otherwise(
            F.zip_with(F.slice(t, 1, F.size(t) - 1), F.slice(t, 2, F.size(t) - 1),
                       lambda a, b: F.concat(a, F.lit(" "), b)))
    return bind(_c(toks), pairs)


def hashtags(toks) -> Column:
    """Tokens that start with '#' and are longer than one character."""
    return F.filter(_c(toks), lambda t: t.startswith("#") & (F.length(t) > 1))


def term_counts(terms) -> Column:
    """Each distinct term of an array once, as (term, count); null gives null. Equal terms meet by sorting."""
    def runs(t):
        starts = F.filter(F.sequence(F.lit(1), F.size(t)), lambda i: (i == 1) | (F.get(t, i - 1) != F.get(t, i - 2)))
        return bind(starts, lambda s: F.zip_with(s, F.slice(F.concat(s, F.array(F.size(t) + 1)), 2, F.size(s)), lambda a, b: F.struct(
            F.get(t, a - 1).alias("term"), (b - a).cast("bigint").alias("count"))))
    return bind(F.sort_array(_c(terms)), lambda t: F.when(F.size(t) > 0, runs(t)))
