"""Log-probabilities of texts from a class-based bigram model.

Exchange clustering assigns words to classes: each word moves to the class that makes the training text
likeliest, given the classes of its neighbours. The model multiplies the chance of a word's class after
the previous class with the chance of the word within its class.

Every word has a class of its own. The most frequent words are clustered first, one after the other, with
all others in groups of about equal frequency. From there, all words choose their classes by their own
neighbours, in rounds over the whole training text.

Texts are read once. Each task cuts its texts into blocks and numbers the words of a block from 1; 0 is the
end. The vocabulary is dealt into shards by a hash of the word, and a block numbers its words shard by
shard. So a block and a shard exchange plain arrays, one row for the words that they share, and no task
holds more of the vocabulary than a shard or the words of a block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.session import stored

FREQUENT = 2000  # words that the first clustering takes one by one
CLASSES = 64
UNSEEN = CLASSES - 1  # the class of words that training has not seen
EXCHANGE_ROUNDS = 8
BLOCK_BYTES = 8_000_000
SHARD_BYTES = 32_000_000  # of text for each shard of the vocabulary
SMOOTHING = 0.1
WORDS_AT_ONCE = 20_000

ENCODED = pa.schema({"block": pa.int64(), "doc_id": pa.int64(), "learns": pa.bool_(), "n_tokens": pa.int64(), "places": pa.binary(),
                     "shard": pa.int32(), "words": pa.string(), "counts": pa.binary()})
NUMBERED = pa.schema({"block": pa.int64(), "shard": pa.int32(), "ids": pa.binary(), "c": pa.binary(), "n_words": pa.int64(), "n_tokens": pa.int64(),
                      "top": pa.list_(pa.struct({"word": pa.string(), "id": pa.int64(), "c": pa.int64()}))})


def _tokens(texts: pa.Array) -> pa.ListArray:
    """The words of each text, A-Z in lower case, and one end. Nulls are the end alone."""
    # A text that ends with a space gives an empty last word, as does an empty text.
    spaced = pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced))


def tokens(text: str | None) -> list[str]:
    """The words of a text, A-Z in lower case, and one end."""
    return _tokens(pa.array([text], pa.string()))[0].as_py()


def _encode(docs: DataFrame, shards: int) -> DataFrame:
    """Rows of two kinds: every text as the places of its tokens in its block's vocabulary, and each block's words by shard.

    ``words`` joins a block's words of one shard by spaces, in the order of their places; ``counts`` says how often
    each occurs in the block's training texts.
    """
    def rows_of(block: int, texts: pa.Table) -> pa.RecordBatch:
        split = _tokens(texts.column("text").combine_chunks())
        found, lengths = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy()
        words, at = found.dictionary, found.indices.to_numpy()
        shard = (hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % shards).astype(np.int64)
        shard[pc.index(words, "").as_py()] = -1  # the end comes first
        order = np.argsort(shard, kind="stable")
        place, width = np.empty(len(words), "<u4"), max(2, -(-len(words).bit_length() // 8))
        place[order] = np.arange(len(words))
        at, learns = place[at], texts.column("learns").to_pylist()
        counts = np.bincount(at[np.repeat(learns, lengths)], minlength=len(words)).astype("<i8")
        rows = [{"block": block, "doc_id": doc_id, "learns": learn, "n_tokens": len(some), "places": some.view("u1").reshape(-1, 4)[:, :width].tobytes()}
                for doc_id, learn, some in zip(texts.column("doc_id").to_pylist(), learns, np.split(at, np.cumsum(lengths)[:-1]))]
        kinds, starts = np.unique(shard[order], return_index=True)
        bounds = [*starts.tolist(), len(words)][1:]
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.take(pa.array(order))), " ").to_pylist()
        for k, some, lo, hi in zip(kinds.tolist()[1:], joined, bounds, bounds[1:]):
            rows.append({"block": block, "shard": k, "words": some, "counts": counts[lo:hi].tobytes()})
        return pa.RecordBatch.from_pylist(rows, ENCODED)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, held = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            ends, start = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64)), 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                end = int(np.searchsorted(ends, done + BLOCK_BYTES - size)) + 1  # with the text that fills the block
                held.append(batch.slice(start, end - start))
                size, start = size + int(ends[min(end, batch.num_rows) - 1] - done), end
                if size >= BLOCK_BYTES:
                    yield rows_of(block, pa.Table.from_batches(held))
                    block, size, held = block + 1, 0, []
        if held:
            yield rows_of(block, pa.Table.from_batches(held))

    return docs.select("doc_id", "text", "learns").mapInArrow(
        encode, "block long, doc_id long, learns boolean, n_tokens long, places binary, shard int, words string, counts binary")


def _number(vocabularies: DataFrame) -> DataFrame:
    """Number the words of each shard, and count them over all blocks.

    Returns a row per block and shard with the words' numbers ``ids`` and counts ``c``. One more row per shard, with no
    block, has its number of different words and of all words in training, and its most frequent ones.
    """
    def number(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, split = key[0].as_py(), pc.ascii_split_whitespace(rows.column("words").combine_chunks())
        found = split.flatten().dictionary_encode()
        ids = np.split(found.indices.to_numpy().astype("<u4"), np.cumsum(pc.list_value_length(split).to_numpy())[:-1])
        words = found.dictionary
        c = np.bincount(found.indices.to_numpy(), _array(rows, "counts", "<i8"), len(words)).astype("<i8")
        least = np.partition(c, -FREQUENT)[-FREQUENT] if len(c) > FREQUENT else 0
        often = np.flatnonzero(c >= max(least, 1))
        top = sorted(zip((-c[often]).tolist(), words.take(pa.array(often)).to_numpy(zero_copy_only=False), often.tolist()))[:FREQUENT]
        out = [{"block": block, "shard": shard, "ids": some.tobytes(), "c": c[some].tobytes()} for block, some in zip(rows.column("block").to_pylist(), ids)]
        out.append({"shard": shard, "n_words": int((c > 0).sum()), "n_tokens": int(c.sum()), "top": [{"word": word, "id": i, "c": -less} for less, word, i in top]})
        return pa.Table.from_pylist(out, NUMBERED)

    return vocabularies.groupBy("shard").applyInArrow(
        number, "block long, shard int, ids binary, c binary, n_words long, n_tokens long, top array<struct<word: string, id: long, c: long>>")


def _array(rows: pa.Table, column: str, kind: str) -> np.ndarray:
    """The arrays in a column, one after the other."""
    return np.frombuffer(b"".join(rows.column(column).to_pylist()), kind)


def _running(texts: pa.Table) -> np.ndarray:
    """The places of all tokens of some texts of a block, one text after the other. They are stored in as few bytes as the block needs."""
    data, places = _array(texts, "places", "u1"), np.zeros((sum(texts.column("n_tokens").to_pylist()), 4), "u1")
    if len(places):
        places[:, :len(data) // len(places)] = data.reshape(len(places), -1)
    return places.view("<u4").ravel()


def _classes(known: pa.Table) -> np.ndarray:
    """The class at each place of a block."""
    return np.r_[np.uint8(0), _array(known.sort_by("shard"), "class", "u1")]


def _bigrams(texts: DataFrame, known: DataFrame, size: int, kinds: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
    """How often each kind of word follows each other one in training; a text follows an end.

    ``kinds`` gives the kind at each place of a block from the block's rows of ``known``.
    """
    def pairs_of(key: tuple[pa.Scalar, ...], texts: pa.Table, known: pa.Table) -> pa.Table:
        kind = kinds(known).astype(np.int64)[_running(texts)]
        n = np.bincount(np.r_[0, kind[:-1]][:len(kind)] * size + kind, minlength=1)
        pairs = np.flatnonzero(n)
        return pa.table({"pair": pa.array(pairs, pa.int64()), "n": pa.array(n[pairs], pa.int64())})

    pairs = texts.where("learns").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(pairs_of, "pair long, n long")
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(size, size)


def _contexts(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """How often each class stands beside each word of a block in training, a row per block and shard.

    ``sizes`` has the number of entries of each word. An entry is a class in ``beside``, raised by CLASSES if it comes
    after the word, and its count in ``n``.
    """
    def beside_words(key: tuple[pa.Scalar, ...], texts: pa.Table, known: pa.Table) -> pa.Table:
        known, at = known.sort_by("shard"), _running(texts).astype(np.int64)
        c = _classes(known)[at]
        before, after = at * 2 * CLASSES + np.r_[np.uint8(0), c[:-1]][:len(c)], at[:-1] * 2 * CLASSES + CLASSES + c[1:]
        keys, n = np.unique(np.r_[before, after], return_counts=True)
        beside, n = (keys % (2 * CLASSES)).astype("u1"), n.astype("<u4")
        own = known.column("class").to_pylist()
        ends = np.cumsum([1, *map(len, own)])
        starts = np.searchsorted(keys, np.arange(ends[-1] + 1) * 2 * CLASSES)
        sizes = np.diff(starts).astype("u1")
        parts = [(sizes[lo:hi].tobytes(), beside[starts[lo]:starts[hi]].tobytes(), n[starts[lo]:starts[hi]].tobytes()) for lo, hi in zip(ends, ends[1:])]
        return pa.Table.from_arrays([known.column("block"), known.column("shard"), known.column("class"),
                                     *(pa.array(part, pa.binary()) for part in (zip(*parts) if parts else [[], [], []]))],
                                    names=["block", "shard", "class", "sizes", "beside", "n"])

    return texts.where("learns").groupBy("block").cogroup(classes.groupBy("block")).applyInArrow(
        beside_words, "block long, shard int, class binary, sizes binary, beside binary, n binary")


def _reassign(contexts: DataFrame, ids: DataFrame, joint: np.ndarray) -> DataFrame:
    """(block, shard, class): each word in the class that makes all its neighbours in training likeliest."""
    follows = np.log(joint + SMOOTHING)
    worth = np.concatenate([follows, follows.T]) - np.log(joint.sum(axis=0) + SMOOTHING * CLASSES)

    def choose(key: tuple[pa.Scalar, ...], near: pa.Table, known: pa.Table) -> pa.Table:
        near, word = near.sort_by("block"), _array(known.sort_by("block"), "ids", "<u4")
        at = np.zeros(int(word.max()) + 1, "u1")
        at[word] = _array(near, "class", "u1")
        entry = np.repeat(word, _array(near, "sizes", "u1"))
        order = np.argsort(entry, kind="stable")
        entry, beside, n = entry[order].astype(np.int64), _array(near, "beside", "u1")[order], _array(near, "n", "<u4")[order]
        for lo in range(0, len(at), WORDS_AT_ONCE):
            old = at[lo:lo + WORDS_AT_ONCE]
            some = slice(*np.searchsorted(entry, [lo, lo + len(old)]))
            counts = np.bincount((entry[some] - lo) * 2 * CLASSES + beside[some], n[some], len(old) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            gain, each = counts @ worth, np.arange(len(old))
            gain[:, 0] = -np.inf
            best = gain.argmax(axis=1)
            at[lo:lo + len(old)] = np.where(gain[each, best] > gain[each, old] + 1e-9, best, old)
        ends = np.cumsum([0, *map(len, near.column("class").to_pylist())])
        chosen = at[word].tobytes()
        return pa.Table.from_arrays([near.column("block"), near.column("shard"), pa.array([chosen[lo:hi] for lo, hi in zip(ends, ends[1:])], pa.binary())],
                                    names=["block", "shard", "class"])

    return contexts.groupBy("shard").cogroup(ids.groupBy("shard")).applyInArrow(choose, "block long, shard int, class binary")


def cluster(texts: DataFrame, ids: DataFrame, classes: DataFrame, rounds: int = EXCHANGE_ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Improve the classes (block, shard, class) of all words; also returns how often class follows class.

    In each round all words choose anew at once. The rounds end early once the training text gets no
    likelier, and the likeliest classes are returned.
    """
    best, kept = -np.inf, None
    for left in range(rounds, -1, -1):
        joint = _bigrams(texts, classes, CLASSES, _classes)
        likelihood = _xlogx(joint).sum() - 2 * _xlogx(joint.sum(axis=0)).sum()
        if kept is not None and likelihood <= best:
            break
        best, kept = likelihood, (classes, joint)
        if left:
            classes = stored(_reassign(_contexts(texts, classes), ids, joint), "word-classes")
    return kept


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """Assign each unit of a bigram table to a class by exchange clustering.

    A unit moves to the class with the largest gain in likelihood; rounds end early once none moves. Unit
    0, the end, keeps class 0 to itself. Units that never occur share the last class.
    """
    total = bigrams.sum(axis=0)
    order = np.argsort(-total, kind="stable")
    order = order[(order != 0) & (total[order] > 0)]
    at = np.full(len(bigrams), classes - 1)
    at[0] = 0
    at[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.zeros((len(bigrams), classes))
    member[np.arange(len(bigrams)), at] = 1
    after, before = bigrams @ member, bigrams.T @ member  # unit by the class that follows, that precedes
    joint = member.T @ after
    mass = joint.sum(axis=1)
    for _ in range(rounds):
        moved = 0
        for u in order:
            a, self_pairs = at[u], bigrams[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[a] -= self_pairs
            left[a] -= self_pairs
            # Take the unit out of its class, then see what it adds to each.
            joint[a] -= right
            joint[:, a] -= left
            joint[a, a] -= self_pairs
            mass[a] -= total[u]
            gain = ((_xlogx(joint + right) - _xlogx(joint)).sum(axis=1) + (_xlogx(joint + left[:, None]) - _xlogx(joint)).sum(axis=0))
            own = joint.diagonal()
            gain += _xlogx(own + right + left + self_pairs) - _xlogx(own + right) - _xlogx(own + left) + _xlogx(own)
            gain -= 2 * (_xlogx(mass + total[u]) - _xlogx(mass))
            gain[0] = -np.inf
            b = int(np.argmax(gain))
            if gain[b] <= gain[a] + 1e-9:
                b = a
            joint[b] += right
            joint[:, b] += left
            joint[b, b] += self_pairs
            mass[b] += total[u]
            if b != a:
                moved, at[u] = moved + 1, b
                for table, pairs in ((after, bigrams[:, u]), (before, bigrams[u])):
                    table[:, a] -= pairs
                    table[:, b] += pairs
        if not moved:
            break
    return at


def _units(known: pa.Table, top: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each row of (shard, ids, c), the words' units: the most frequent have their own, all others share one by frequency."""
    units = []
    for shard, ids, c in zip(*(known.column(name).to_pylist() for name in ("shard", "ids", "c"))):
        ids, unit = np.frombuffer(ids, "<u4"), FREQUENT + np.frexp(np.frombuffer(c, "<i8").astype(float))[1]
        if shard in top:
            words, own = top[shard]
            at = np.minimum(np.searchsorted(words, ids), len(words) - 1)
            unit = np.where(words[at] == ids, own[at], unit)
        units.append(unit)
    return units


def _start(texts: DataFrame, words: DataFrame, top: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(block, shard, class): the classes of all words by those of their units."""
    start = exchange(_bigrams(texts, words, FREQUENT + 1 + 64, lambda known: np.concatenate([[0], *_units(known.sort_by("shard"), top)]))).astype("u1")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.frombuffer(c, "<i8") > 0 for c in batch.column("c").to_pylist()]
            classes = [np.where(known, start[unit], np.uint8(UNSEEN)).tobytes() for known, unit in zip(seen, _units(batch, top))]
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("shard"), pa.array(classes, pa.binary())], names=["block", "shard", "class"])

    return stored(words.mapInArrow(assign, "block long, shard int, class binary"), "word-classes")


def _members(known: DataFrame) -> np.ndarray:
    """The number of different training words in each class."""
    def members_of(key: tuple[pa.Scalar, ...], known: pa.Table) -> pa.Table:
        ids, first = np.unique(_array(known, "ids", "<u4"), return_index=True)
        seen = _array(known, "c", "<i8")[first] > 0
        n = np.bincount(_array(known, "class", "u1")[first][seen], minlength=CLASSES)
        return pa.table({"class": pa.array(range(CLASSES), pa.int32()), "n": pa.array(n, pa.int64())})

    members = np.zeros(CLASSES)
    for row in known.groupBy("shard").applyInArrow(members_of, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        members[row["class"]] = row["n"]
    return members


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every document with a model of those rows where ``learns`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per input row. Tokens are
    words, A-Z in lower case, and one end a text; null and empty texts are the end alone. ``base_score`` is
    the log10 probability by word frequencies, ``score`` that by the class model, both smoothed alike for
    words that training has not seen. Without training rows all words are unseen.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learns, F.lit(False)).alias("learns"))
    n_bytes, n_ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learns")).first()
    # Stored by block and by shard, so that the rounds only move what they change.
    encoded = stored(_encode(docs, 1 + n_bytes // SHARD_BYTES), "encoded-texts", "block")
    texts = encoded.where("shard IS NULL").select("block", "doc_id", "learns", "n_tokens", "places")
    numbered = stored(_number(encoded.where("shard IS NOT NULL").select("block", "shard", "words", "counts")), "vocabularies", "shard")
    words = numbered.where("block IS NOT NULL").select("block", "shard", "ids", "c")
    n_words, n_train = numbered.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_words", "n_tokens"))).first()
    n_words, n_train = n_words + (n_ends > 0), n_train + n_ends
    own = defaultdict(list)
    for unit, row in enumerate(numbered.select("shard", F.inline("top")).orderBy(F.desc("c"), "word").limit(FREQUENT).collect(), 1):
        own[row.shard].append((row.id, unit))
    top = {shard: tuple(np.array(sorted(units)).T) for shard, units in own.items()}

    classes, joint = cluster(texts, words.select("block", "shard", "ids"), _start(texts, words, top))
    known = words.join(classes, ["block", "shard"])
    unigrams = joint.sum(axis=0)
    follow = (unigrams + SMOOTHING) / (unigrams + SMOOTHING).sum()
    step = np.log10((joint + 10 * follow) / (joint.sum(axis=1, keepdims=True) + 10))
    members = _members(known)
    members[0] += n_ends > 0
    members[UNSEEN] += 1
    within = np.log10(unigrams + SMOOTHING * (members + 1))
    base = float(np.log10(n_train + SMOOTHING * (n_words + 1)))

    def score(key: tuple[pa.Scalar, ...], texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("shard")
        counts, classes = np.r_[n_ends, _array(known, "c", "<i8")], _classes(known).astype(np.int64)
        classes[0] = 0 if n_ends else UNSEEN
        masses, sums = np.log10(counts + SMOOTHING), []
        lengths = texts.column("n_tokens").to_numpy()
        for at in np.split(_running(texts), np.cumsum(lengths)[:-1]):
            c, mass = classes[at], masses[at].sum()
            sums.append((int((counts[at] > 0).sum()), mass - len(at) * base, mass + step[np.r_[0, c[:-1]], c].sum() - within[c].sum()))
        n_known, base_score, scores = zip(*sums)
        return pa.Table.from_arrays(
            [texts.column("doc_id"), texts.column("n_tokens"), pa.array(n_known, pa.int64()), pa.array(np.full(len(lengths), n_train, np.int64)),
             pa.array(base_score, pa.float64()), pa.array(scores, pa.float64())],
            names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
