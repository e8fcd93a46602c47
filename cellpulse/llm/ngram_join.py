"""Link documents whose sets of word shingles are alike, and name the groups that the links make.

Equal sets collapse first. Two sets that are alike share one of their few rarest shingles, so only sets with a
rare shingle in common can be linked. Such a group of sets meets in a signature tree: each node holds the
sizes of the sets below it and their shingles as one bitmap. The tree is traversed against itself, and a pair of
nodes goes no further if the most that any two of their sets can share is too little, or if all of them are
connected already.

The first trees are made of bitmaps alone. What they can't tell apart is connected into clusters, so every link is
within a cluster. Each set then sends its text to its cluster only, where another tree finds the links for certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.joins import sized_broadcast
from cellpulse.llm.common import utf8
from cellpulse.operators.components import connected_components
from cellpulse.session import stored

SHINGLE_WORDS = 4
SIMILARITY = 85  # per cent
BUCKET_BITS = 18  # shingles are counted in this many buckets, so that the counts fit everywhere
FANOUT = 8
GROUP_SHINGLES = 1_000_000  # that one task compares at once; larger groups are cut into blocks
MOST_BITS = 16  # a set's bitmap has at most 2 to the power of this many
WORDS_REMEMBERED = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The hash of each word, found when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


class Shingler:
    """Turns texts into sorted arrays of their distinct shingles, each a 64-bit hash."""

    def __init__(self, words: int):
        self.words, self.known = words, WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        words = utf8(text).lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > WORDS_REMEMBERED:
            self.known = WordHashes()
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        length = min(self.words, len(words))
        total = np.full(len(words) - length + 1, length, np.uint64)
        for i in range(length):
            total = (total ^ hashes[i:len(words) - length + 1 + i]) * MIX
            total ^= total >> np.uint64(29)
        total.sort()
        return total[np.r_[True, total[1:] != total[:-1]]]


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _bucket_counts(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How many documents' shingles fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = Shingler(shingle_words), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(counts, _bucket(shingles(text)), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _bitmap(shingles: np.ndarray, width: int) -> np.ndarray:
    """A bitmap of 2 ** width bits with those set that some shingle falls on."""
    flags = np.zeros(1 << width, bool)
    flags[(shingles & np.uint64((1 << width) - 1)).view(np.int64)] = True
    return np.packbits(flags)


def _widths(size: int, similarity: int) -> list[int]:
    """The bitmap widths for sets of a size: its own, and that of the largest similar sets if it differs.

    So two similar sets have one width in common.
    """
    return sorted({min(max(6, (4 * n).bit_length()), MOST_BITS) for n in (size, 100 * size // similarity)})


def _sets(docs: DataFrame, counts: np.ndarray, shingle_words: int, similarity: int) -> DataFrame:
    """Every document's set: its size ``n``, ``set_key``, its rarest shingles, and its bitmaps by width."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    bitmap = pa.struct([("width", pa.int32()), ("bits", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = Shingler(shingle_words), shared.value
        for batch in batches:
            sizes, keys, rare, bitmaps = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                sizes.append(len(found))
                keys.append(xxhash.xxh128_digest(found.tobytes()))
                order = np.argsort(counts[_bucket(found)], kind="stable")
                rare.append(found[order[:len(found) + similarity * len(found) // -100 + 1]].view(np.int64) if len(found) else [])
                bitmaps.append([{"width": w, "bits": _bitmap(found, w).tobytes()} for w in _widths(len(found), similarity)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(rare, pa.list_(pa.int64())), pa.array(bitmaps, pa.list_(bitmap))],
                                             names=["doc_id", "text_key", "n", "set_key", "rare", "bitmaps"])

    return docs.select(F.col("doc_id").cast("long"), F.md5("text").alias("text_key"), "text").mapInArrow(
        find, "doc_id long, text_key string, n long, set_key binary, rare array<long>, bitmaps array<struct<width: int, bits: binary>>")


class SignatureTree:
    """Sets of shingles, as bitmaps, below nodes that hold their sizes and all their bits."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, similarity: int):
        self.similarity = similarity
        # Shingles that share a bit with another one of their set: a bitmap can hide that many.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, hidden = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(hidden, starts)))

    def may_link(self, level: int, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the other nodes that can have a set alike to one below the first node."""
        bits, least, most, hidden = self.levels[level]
        shared = np.bitwise_count(bits[others] & bits[one]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[others], hidden[one])
        shared = np.minimum(shared, np.minimum(most[others], most[one]))
        return others[(100 + self.similarity) * shared >= self.similarity * (np.maximum(least[others], shared) + np.maximum(least[one], shared))]

    def pairs(self, groups: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of sets that can be alike and are in different groups. The groups may be joined on the way."""
        todo = [(len(self.levels) - 1, 0, 0)]
        while todo:
            level, a, b = todo.pop()
            width = FANOUT ** level
            first, second = groups[a * width:(a + 1) * width], groups[b * width:(b + 1) * width]
            if (first == first[0]).all() and (second == first[0]).all():
                continue
            if level == 0:
                yield a, b
                continue
            n = len(self.levels[level - 1][0])
            for child in range(a * FANOUT, min((a + 1) * FANOUT, n)):
                others = np.arange(max(child, b * FANOUT), min((b + 1) * FANOUT, n))
                todo += [(level - 1, child, int(other)) for other in self.may_link(level - 1, child, others)]


def _join(groups: np.ndarray, a: int, b: int) -> None:
    groups[groups == groups[b]] = groups[a]


def connecting_links(sets: list[np.ndarray], groups: np.ndarray, similarity: int) -> Iterator[tuple[int, int]]:
    """Links between sets that, with the given groups, connect all that links connect."""
    sizes, groups = np.array([len(s) for s in sets]), groups.copy()
    width = _widths(int(sizes.max()), similarity)[0]
    tree = SignatureTree(np.stack([_bitmap(s, width) for s in sets]).view(np.uint64), sizes, similarity)
    for a, b in tree.pairs(groups):
        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if 100 * shared >= similarity * (len(sets[a]) + len(sets[b]) - shared):
            yield a, b
            _join(groups, a, b)


def _in_blocks(members: DataFrame, seed: int) -> DataFrame:
    """Cut groups with too many shingles for one task into ``blocks`` blocks; ``block`` depends on the seed."""
    size = members.groupBy("group").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("blocks"))
    return members.join(size, "group").withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("blocks")).cast("int"))


def _block_pairs(members: DataFrame) -> DataFrame:
    """Let every two blocks of a group meet: members with the ``block`` and ``other`` that they are in together."""
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pair = F.transform(others, lambda other: F.struct(F.least("block", other).alias("block"), F.greatest("block", other).alias("other")))
    return members.withColumn("pair", F.explode(pair)).drop("block").select("*", "pair.*").drop("pair", "blocks")


def _rows_by_group(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[list[tuple]]:
    """The rows of each group, without their leading key columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, key=lambda row: row[:n_keys]):
        yield [row[n_keys:] for row in group]


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    u, v = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])


def _link_blocks(members: DataFrame, texts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links (u, v) between the sets (id, linked) that are in a group's ``block`` and ``other`` together, by their whole texts."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(shingle_words)
        for rows in _rows_by_group(batches, 3):
            sets = sorted(((shingles(text), id_, linked) for id_, linked, text in rows), key=lambda s: (s[0][:2].tolist(), len(s[0])))
            _, groups = np.unique([linked for *_, linked in sets], return_inverse=True)
            yield _edges([(sets[a][1], sets[b][1]) for a, b in connecting_links([s for s, *_ in sets], groups, similarity)])

    key = ["group", "block", "other"]
    members = stored(members.select(*key, "id", "linked"), "set-blocks")
    return texts.join(sized_broadcast(members, members.count()), "id").select(*key, "id", "linked", "text").repartition(
        *key).sortWithinPartitions(*key).mapInArrow(link, "u long, v long")


def _possible_links(members: DataFrame, similarity: int) -> DataFrame:
    """Pairs (u, v) that connect all sets (id, n, width, bits) of a group that can be alike by their bitmaps."""
    key = ["group", "width", "block", "other"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rows_by_group(batches, len(key)):
            rows.sort(key=lambda row: (row[2], row[1]))
            ids, sizes, bits = zip(*rows)
            groups, found = np.arange(len(rows)), []
            tree = SignatureTree(np.frombuffer(b"".join(bits), np.uint64).reshape(len(rows), -1), np.array(sizes), similarity)
            for a, b in tree.pairs(groups):
                found.append((ids[a], ids[b]))
                _join(groups, a, b)
            yield _edges(found)

    return members.select(*key, "id", "n", "bits").repartition(*key).sortWithinPartitions(*key).mapInArrow(find, "u long, v long")


def _with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links).withColumnsRenamed({"node": "id", "component": "found"})
    return members.drop("linked").join(found, "id", "left").withColumn("linked", F.coalesce("found", "id")).drop("found")


def _different_groups(members: DataFrame) -> DataFrame:
    """The members (id, group) of one of each lot of groups with the same sets."""
    state = members.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"))
    return members.join(state.groupBy("n", "ids").agg(F.min("group").alias("group")).select("group"), "group")


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group the documents (doc_id, text) that links connect, directly or through others.

    Two documents are linked if they share ``similarity`` per cent of the distinct shingles that either has. A shingle is a
    run of ``shingle_words`` words, A-Z in lower case; a shorter text is one shingle as a whole. Texts without words, null
    ones too, are linked with nothing.

    Returns (doc_id, n_shingles, component_id), one row per input row. The component is the smallest doc_id of the
    group; a null doc_id names none unless its whole group has no other. Each row is a document of its own, even if its
    doc_id is null or repeats. Other columns are ignored.
    """
    found = _sets(docs, _bucket_counts(docs, shingle_words), shingle_words, similarity).withColumn("id", F.monotonically_increasing_id())
    found = stored(found, "shingle-sets")
    sets = stored(found.where("n > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.min("doc_id").alias("first_id")), "distinct-sets")
    one = found.join(sets.select("id"), "id", "left_semi")

    postings = one.select("id", "n", F.explode("rare").alias("group"))
    by_size = Window.partitionBy("group").orderBy("n")
    # A set needs another one of about its size in the group; the nearest sizes tell.
    near = (F.lag("n").over(by_size) * 100 >= F.col("n") * similarity) | (F.lead("n").over(by_size) * similarity <= F.col("n") * 100)
    common = postings.withColumn("near", near).where("near").select("id", "group")
    members = stored(_different_groups(stored(common, "set-groups")), "different-groups")
    bitmaps = one.join(members.select("id").distinct(), "id", "left_semi").select("id", "n", F.explode("bitmaps").alias("b")).select("id", "n", "b.*")
    signed = _block_pairs(_in_blocks(members.join(one.select("id", "n"), "id"), 0)).drop("n").join(bitmaps, "id")
    clusters = connected_components(_possible_links(signed, similarity)).withColumnsRenamed({"node": "id", "component": "group"})
    clusters = stored(clusters.join(one.select("id", "n", "text_key"), "id"), "set-clusters")
    texts = docs.select(F.md5("text").alias("text_key"), "text").join(clusters.select("id", "text_key"), "text_key")
    texts = stored(texts.groupBy("id").agg(F.first("text").alias("text")), "set-texts")

    # Clusters of one block are done after the first round. In larger ones, the second round links what near copies were cut
    # into, and the third lets all blocks meet whose sets are not all linked.
    links = clusters.select(F.col("id").alias("u"), F.col("id").alias("v")).limit(0)
    for number in range(3):
        placed = _in_blocks(clusters, number)
        if number:
            large = placed.where("blocks > 1")
            if large.isEmpty():
                break
            placed = _with_components(large, links)
            open_groups = placed.groupBy("group").agg(F.min("linked").alias("low"), F.max("linked").alias("high")).where("low < high")
            placed = placed.join(open_groups.select("group"), "group")
        else:
            placed = placed.withColumn("linked", F.col("id"))
        placed = _block_pairs(placed) if number == 2 else placed.withColumn("other", F.col("block"))
        links = stored(links.unionByName(_link_blocks(placed, texts, shingle_words, similarity)), "set-links")

    rooted = _with_components(sets, links)
    named = rooted.groupBy("linked").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "linked").select("set_key", "component_id")
    return found.join(groups, "set_key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
