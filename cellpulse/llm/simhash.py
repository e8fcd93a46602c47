"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in at most three bits are linked. Three differing bits
spread over two halves leave one half with at most one, so every fingerprint is indexed under both
halves, once whole and once with each bit deleted. Fingerprints that share such a signature are
compared in full; what is kept of a signature is a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.common import utf8
from cellpulse.operators.components import connected_components
from cellpulse.session import stored

HASH_SEED = 42
MAX_BITS = 3
HALF_BITS = 32
WHOLE = HALF_BITS  # the signature of a half without a deleted bit
SIGNATURES = HALF_BITS + 1
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned 64-bit number; zero where it has no word."""
    words = utf8(text).lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE].astype(">u8").view(np.uint8)
        counts += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every row; other columns are left out."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        signed, "doc_id long, fingerprint long")


def _forest(prints: np.ndarray, deleted: int, shift: int) -> list[tuple[int, int]]:
    """Links that connect whatever one signature connects: each print meets only prints not yet reached."""
    links = []
    left = prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _linked(left, at, deleted, shift)
            reached = left[near]
            links.extend((at, other) for other in reached)
            queue.extend(reached)
            left = left[~near]
    return links


def _linked(a: np.ndarray, b, deleted, shift) -> np.ndarray:
    """At most MAX_BITS bits differ, and the deleted bit is one of them, so that no other signature has the pair."""
    apart = a ^ b
    own = (deleted == WHOLE) | ((apart >> (shift + np.minimum(deleted, HALF_BITS - 1)).astype(np.uint64)) & np.uint64(1) == 1)
    return (np.bitwise_count(apart) <= MAX_BITS) & own


def _links_of_runs(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links among prints of equal keys; the keys are sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    signature = keys[starts] >> HALF_BITS
    deleted, shift = signature % SIGNATURES, signature // SIGNATURES * HALF_BITS
    pairs = sizes == 2
    at = starts[pairs]
    at = at[_linked(prints[at], prints[at + 1], deleted[pairs], shift[pairs])]
    links = [np.stack([prints[at], prints[at + 1]], axis=1)]
    for i in np.flatnonzero(sizes > 2):
        if found := _forest(prints[starts[i]:starts[i] + sizes[i]], deleted[i], shift[i]):
            links.append(np.array(found, dtype=np.uint64))
    return np.concatenate(links)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def batch_of(links: np.ndarray) -> pa.RecordBatch:
        ends = links.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["u", "v"])

    for batch in batches:
        keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
        prints = np.r_[prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
        if len(keys):
            whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            if whole:
                yield batch_of(_links_of_runs(keys[:whole], prints[:whole]))
                keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield batch_of(_links_of_runs(keys, prints))


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (u, v) that connect all of ``distinct`` (fingerprint) that lie within three bits."""
    spread = distinct.selectExpr("fingerprint", f"explode(sequence(0, {2 * SIGNATURES - 1})) AS signature")
    half = spread.selectExpr(
        "fingerprint", "signature",
        f"CASE WHEN signature < {SIGNATURES} THEN fingerprint & 4294967295L "
        f"ELSE shiftrightunsigned(fingerprint, {HALF_BITS}) END AS half")
    keyed = half.selectExpr(
        f"shiftleft(CAST(signature AS BIGINT), {HALF_BITS})"
        f" | (half & ~shiftleft(1L, signature % {SIGNATURES})) AS key", "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint every document and name its group of near copies.

    Returns (doc_id, fingerprint: 16 hex digits, component_id), one row per input row. The
    component is the smallest doc_id reachable over links of at most three differing bits, the
    document's own included. Texts are compared in lower case (A-Z) by shingles of
    ``shingle_words`` words, repeats included; a shorter text is one shingle. Null, empty and
    blank texts have fingerprint zero and are linked like any other. A null doc_id never names a
    component unless all of its group are null.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = connected_components(link_fingerprints(distinct.select("fingerprint")))
    rooted = distinct.join(nodes, distinct["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest doc_id.

    Columns stay as they are. Each row is a document of its own, whatever its doc_id: rows with different
    texts stay even if their doc_id is null or repeats. Within a group, a null doc_id comes last.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words)
    ids = rows.select("_row", F.col("doc_id").cast("long").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "_row"))["_row"]
    keep = groups.join(ids, groups["doc_id"] == ids["_row"]).groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows.join(keep, "_row", "left_semi").drop("_row")
