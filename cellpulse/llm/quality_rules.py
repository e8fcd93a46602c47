"""Quality verdicts from a learned decision list.

Sequential covering grows one rule at a time, a conjunction of thresholds on text statistics, prunes it
on rows that did not grow it, and sets the rows that it covers aside. The list is short enough to read
and runs as one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.common import utf8

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:'\"()-"
WINDOW = 5
TRAINING_ROWS = 20_000
THRESHOLDS = 64  # tried per statistic, at equal shares of the rows
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_distinct_words", "n_lines", "n_marks", "n_upper", "longest_word")
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "longest_word": "longest_word",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, map(len, repeat(numbers))), np.uint64, len(words))
    n = len(words) - WINDOW + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ (ids[i:i + n] + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    twins = order[np.r_[same, False] | np.r_[False, same]]
    seen: dict[tuple, int] = {}
    for at in twins:  # equal mixed numbers almost always mean equal windows; make sure
        window = tuple(words[at:at + WINDOW])
        seen[window] = seen.get(window, 0) + 1
    covered = np.zeros(len(words) + 1, np.int64)
    for at in twins:
        if seen[tuple(words[at:at + WINDOW])] > 1:
            covered[at] += 1
            covered[at + WINDOW] -= 1
    return int((np.cumsum(covered) > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The values of STATISTICS for one text; all zero for a null."""
    data = utf8(text)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda characters: len(data) - len(data.translate(None, characters))
    return (len(words), len(text or "") - without(WHITE_SPACE), without(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), len(lines), without(MARKS),
            without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), max(map(len, words), default=0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, the STATISTICS as longs) of every row's whole text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t) for t in batch.column(1).to_pylist()], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], names=["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, x: np.ndarray) -> np.ndarray:
        values = x[:, list(FEATURES).index(self.feature)]
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule]) if rule else np.ones(len(x), bool)


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition that tells most about the covered rows until only bad ones are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and bad.any() and not bad.all():
        before, best, choice = np.log2(bad.mean()), 1e-9, None
        for i, feature in enumerate(FEATURES):
            for threshold in np.unique(np.quantile(x[:, i], np.linspace(0, 1, THRESHOLDS + 1)[:-1], method="lower")):
                for above in (True, False):
                    inside = (x[:, i] > threshold) == above
                    hits = (inside & bad).sum()
                    if hits and (gain := hits * (np.log2(hits / inside.sum()) - before)) > best:
                        best, choice = gain, Condition(feature, above, float(threshold))
        if choice is None:
            break
        inside = choice.holds(x)
        rule, x, bad = (*rule, choice), x[inside], bad[inside]
    return rule


def _worth(rule: Rule, x: np.ndarray, bad: np.ndarray) -> float:
    inside = _covered(rule, x)
    return (2 * (inside & bad).sum() - inside.sum()) / max(inside.sum(), 1)


def learn_rules(x: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Rules that each cover bad rows; ``x`` holds a row's FEATURES. Every third row prunes instead of growing."""
    grows = np.arange(len(x)) % 3 != 2
    rules: list[Rule] = []
    while (bad & grows).any():
        rule = _grow(x[grows], bad[grows])
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(r, x[~grows], bad[~grows]), default=())
        inside = _covered(rule, x)
        if not rule or (inside & bad).sum() < MIN_PRECISION * inside.sum() or (
                (inside & ~grows).any() and _worth(rule, x[~grows], bad[~grows]) < 2 * MIN_PRECISION - 1):
            break
        rules.append(rule)
        x, bad, grows = x[~inside], bad[~inside], grows[~inside]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a row with STATISTICS is kept: the first rule that fits rejects it, and no rule keeps it."""
    chain = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        chain = chain.when(F.expr(" AND ".join(c.sql() for c in rule)), F.lit(False))
    return chain.otherwise(F.lit(True))


def train_rules(stats: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from at most ``max_rows`` rows that ``labels`` (doc_id, quality 0/1) marks, taken in hash order.

    Null labels are left out. Without labelled rows of both kinds there are no rules.
    """
    marked = stats.join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    rows = marked.orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(max_rows).selectExpr(
        "quality", *(f"CAST({sql} AS DOUBLE)" for sql in FEATURES.values())).collect()
    table = np.array([tuple(row) for row in rows], float).reshape(-1, len(FEATURES) + 1)
    return learn_rules(table[:, 1:], table[:, 0] == 0)
