"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the three-character subsequences they share, gaps allowed: each
occurrence weighs GAP_DECAY to the power of the characters it spans. An insult with letters inserted,
dots between them or an unknown ending therefore stays close to the insult. Landmark words span
the Nystrom feature space, in which a linear machine with squared hinge loss is trained. What it
learns folds into one weight per subsequence, so scoring a word costs a few table lookups.

Labels belong to whole documents. Training finds the words that make a document toxic: each pass takes
the most toxic word of every toxic document as an example for the next. A document's probability
follows from its two worst words, so that one chance likeness in a long text weighs less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAP_DECAY = 0.7
SPAN = 5  # characters that a subsequence can spread over
LETTERS = 64  # codes: 0 none, 1-26 a-z, 27-61 other characters, 62 a word's start, 63 its end
WORD_PART = 24  # longer words are scored in overlapping parts of this length
LANDMARKS = 256
TRAINING_DOCS = 3000  # of each label at most; taken in hash order
ROUNDS = 5
PENALTY = 0.1
TEXTS_AT_ONCE = 256
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 20_000
MIN_TO_SPLIT = 100
NO_WORD = -3.0  # stands for a word that is missing
STEPS = [(a, b) for a in range(1, SPAN) for b in range(a + 1, SPAN)]
PUNCTUATION = ".,;:!?\"'()[]"


SPELLED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text, those with other characters inside also without them.

    Letters spelled out with spaces between count as one word, too.
    """
    text = (text or "").lower()
    words = [word.strip(PUNCTUATION) for word in text.split()]
    words += ["".join(filter(str.isalpha, word)) for word in words if not word.isalpha()]
    words += [spelled.replace(" ", "") for spelled in SPELLED.findall(text)]
    return [word for word in words if word]


def worst_two(words: list[str], values: dict[str, float]) -> tuple[float, float]:
    """The two largest values among a text's words, repeats included; a missing word counts as NO_WORD."""
    return tuple(sorted([*map(values.__getitem__, words), NO_WORD, NO_WORD])[-2:])


def _parts(word: str) -> list[str]:
    """A word of up to WORD_PART characters as it is, a longer one in overlapping parts."""
    return [word[start:start + WORD_PART] for start in range(0, max(1, len(word) - WORD_PART // 2), WORD_PART // 2)]


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of every part of every word, and the word that each part belongs to."""
    parts, owners = [], []
    for i, word in enumerate(words):
        for part in _parts(word):
            parts.append(part)
            owners.append(i)
    points = np.array(parts, dtype=f"U{WORD_PART}").view(np.uint32).reshape(len(parts), WORD_PART).astype(np.int64)
    latin = (points >= 97) & (points <= 122)
    inner = np.where(points == 0, 0, np.where(latin, points - 96, 27 + points % 35))
    codes = np.zeros((len(parts), WORD_PART + 2), np.int64)
    codes[:, 0], codes[:, 1:-1] = LETTERS - 2, inner
    codes[np.arange(len(parts)), 1 + (points > 0).sum(axis=1)] = LETTERS - 1
    return codes, np.array(owners, np.int64)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each pair of steps: the subsequences that begin at every character, zero where the word ends, and their weight."""
    padded = np.pad(codes, ((0, 0), (0, SPAN)))
    width = codes.shape[1]
    for a, b in STEPS:
        last = padded[:, b:b + width]
        yield np.where(last > 0, (codes * LETTERS + padded[:, a:a + width]) * LETTERS + last, 0), GAP_DECAY ** (b + 1)


def _norms(codes: np.ndarray) -> np.ndarray:
    """Scales words of all lengths alike: the weights of their subsequences as a vector's length."""
    length = (codes > 0).sum(axis=1)
    return np.sqrt(sum(np.maximum(length - b, 0) * GAP_DECAY ** (2 * b + 2) for _, b in STEPS) + 1e-9)


def score_words(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The machine's value for each word: over all its parts, the largest."""
    portions = [_score_portion(words[i:i + WORDS_AT_ONCE], weights) for i in range(0, len(words), WORDS_AT_ONCE)]
    return np.concatenate([np.zeros(0), *portions])


def _score_portion(words: list[str], weights: np.ndarray) -> np.ndarray:
    codes, owners = _codes(words)
    total = sum(weights[found].sum(axis=1) * weight for found, weight in _subsequences(codes)) / _norms(codes)
    scores = np.full(len(words), -np.inf)
    np.maximum.at(scores, owners, total)
    return scores


def _columns(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences of some words, and each subsequence's place among them; 0 stands for all others."""
    codes, _ = _codes(words)
    found = np.unique(np.concatenate([f.ravel() for f, _ in _subsequences(codes)] + [np.zeros(1, np.int64)]))
    places = np.zeros(LETTERS ** 3, np.int64)
    places[found] = np.arange(len(found))
    return found, places


def _features(words: list[str], places: np.ndarray) -> np.ndarray:
    """Each word, of one part, as a normalised row over the subsequences that have a place."""
    codes, _ = _codes(words)
    width = places.max() + 1
    rows = np.zeros(len(words) * width)
    for found, weight in _subsequences(codes):
        rows += np.bincount((places[found] + np.arange(len(words))[:, None] * width).ravel(), minlength=len(rows)) * weight
    rows = rows.reshape(len(words), width)
    rows[:, 0] = 0
    return rows / _norms(codes)[:, None]


def _separate(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last one is the bias."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        xs, c = x[inside], counts[inside]
        new = np.linalg.solve(xs.T @ (xs * c[:, None]) + PENALTY * np.eye(len(w)), xs.T @ (c * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by subsequence, and the logistic curve over a document's two largest word values."""

    weights: np.ndarray
    curve: tuple[float, float, float]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """The chance that a document is toxic, from its two largest word values."""
        return 1 / (1 + np.exp(-np.clip(values @ self.curve[:2] + self.curve[2], -60, 60)))


def _calibrate(values: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Slopes and offset of a logistic curve, fitted to softened labels so that it stays finite."""
    target = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, w = np.c_[values, np.ones(len(values))], np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(3), x.T @ (p - target) + 1e-3 * w)
    return tuple(map(float, w))


def _word_weights(toxic: list[list[str]], clean: list[list[str]]) -> np.ndarray:
    """The machine's weight for each subsequence.

    Long words are learned from by their parts, so that the most toxic part of a document is its example.
    """
    toxic, clean = ([[part for word in words for part in _parts(word)] for words in docs] for docs in (toxic, clean))
    seen = Counter(word for words in clean for word in set(words))
    suspects = Counter(word for words in toxic for word in set(words) if word not in seen)
    names = sorted(suspects, key=lambda w: (-suspects[w], w))
    common = sorted(seen, key=lambda w: (-seen[w], w))
    spread = common[::max(1, len(common) // (LANDMARKS // 2))]
    order = np.array([suspects[w] for w in names], float)
    worst: list[str] = []
    for _ in range(ROUNDS):
        value = dict(zip(names, order))
        witnesses = Counter(best for words in toxic
                            if (best := max((w for w in words if w in value), key=lambda w: (value[w], w), default=None)))
        bad = [w for w, _ in witnesses.most_common()]
        found, places = _columns([*bad[:LANDMARKS // 2], *spread[:LANDMARKS // 2]])
        landmarks = _features([*bad[:LANDMARKS // 2], *spread[:LANDMARKS // 2]], places)
        values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
        project = vectors / np.sqrt(np.maximum(values, 1e-3))
        basis = project.T @ landmarks
        examples = [*bad[:2000], *common[:2000], *common[2000::max(1, len(common) // 3000)], *worst]
        x = np.concatenate([_features(examples[i:i + 200], places) @ basis.T for i in range(0, len(examples), 200)])
        y = np.r_[np.ones(len(bad[:2000])), -np.ones(len(examples) - len(bad[:2000]))]
        counts = np.r_[[float(witnesses[w]) for w in bad[:2000]], np.ones(len(examples) - len(bad[:2000]))]
        counts /= np.where(y > 0, counts[y > 0].sum(), counts[y < 0].sum()) / 1000
        w = _separate(x, y, counts)
        weights = np.zeros(LETTERS ** 3)
        weights[found] = w[:-1] @ basis
        order = score_words(names, weights)
        clean_values = score_words(common, weights)
        worst = list(dict.fromkeys([*worst, *(common[i] for i in np.argsort(-clean_values)[:500])]))
    return weights


def fit(toxic: list[list[str]], clean: list[list[str]]) -> ToxicityModel:
    """Learn from the words of toxic and clean documents; without both kinds every document scores near 0.

    Every fourth document of each kind is kept from the machine and sets the curve instead; where toxic
    documents are few, all serve for both.
    """
    if not toxic or not clean:
        return ToxicityModel(np.zeros(LETTERS ** 3), (0.0, 0.0, -10.0))
    if len(toxic) < MIN_TO_SPLIT:
        judged, n_toxic, weights = [*toxic, *clean], len(toxic), _word_weights(toxic, clean)
    else:
        judged, n_toxic = [*toxic[::4], *clean[::4]], len(toxic[::4])
        weights = _word_weights(*([words for i, words in enumerate(docs) if i % 4] for docs in (toxic, clean)))
    names = sorted({word for words in judged for word in words})
    values = dict(zip(names, score_words(names, weights)))
    worst = np.array([worst_two(words, values) for words in judged])
    return ToxicityModel(weights, _calibrate(worst, np.arange(len(worst)) < n_toxic))


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text, those that repeat twice: nothing else matters in training."""
    for batch in batches:
        words = [[w for w, n in Counter(words_of(text)).items() for _ in range(min(n, 2))] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.list_(pa.string()))], names=["doc_id", "words"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, toxic 0/1) marks.

    At most ``max_docs`` documents of each label are used, taken in the order of a hash of doc_id, so
    that reruns agree. Null labels and empty texts are left out. Only the words of these documents come to the driver.
    """
    marked = docs.select("doc_id").join(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "doc_id")
    names: dict[str, str] = {}  # one copy of each word serves all documents

    def sample(toxic: int) -> list[list[str]]:
        chosen = marked.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(max_docs)
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").where("text <> ''")
        found = texts.mapInArrow(_training_words, "doc_id long, words array<string>").toArrow()
        rows = ((doc_id.as_py(), [names.setdefault(w, w) for w in words.as_py()]) for doc_id, words in zip(*found.columns))
        return [words for _, words in sorted(rows)]

    return fit(sample(1), sample(0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that each row's text is toxic; other columns stay.

    A column of that name is replaced. Texts without a word, null ones too, score 0.
    """
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [words_of(text) for text in part.column(at).to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known = {}
                _remember(known, set().union(*texts), model)
                scores = model.probability(np.array([worst_two(words, known) for words in texts]))
                scores[[not words for words in texts]] = 0.0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, column])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def _remember(known: dict[str, float], words: Iterable[str], model: ToxicityModel) -> None:
    new = [word for word in words if word not in known]
    known.update(zip(new, score_words(new, model.weights).tolist()))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Keep the rows whose toxicity is under ``threshold``, with their columns as they are."""
    scored = score_toxicity(docs, train_toxicity(docs, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < threshold).drop("_toxicity")
