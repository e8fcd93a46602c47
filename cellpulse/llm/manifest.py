"""A Merkle manifest of a dataset, and proofs that single rows belong to it unchanged.

Every row is a leaf. The leaves of each group form a tree in which eight neighbours give one node, and
the groups' roots form a tree of their own, so a single digest vouches for all rows. A row's proof is made
of the nodes beside its way up to that digest; whoever has row, proof and digest needs nothing else.

Proofs are made for many rows at once. Blocks of neighbouring leaves first work out which nodes they
lack together, no node twice and none that follows from their own leaves. They fetch those with one join,
derive the nodes they share, and cut each row's proof out of what they hold. No task sees more than a block,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellpulse.session import stored

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS  # leaves that one task holds together
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
TOP = "/"  # the tree of the groups' roots; names of groups are empty or start with "="
PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the rows with their place; ``nodes`` (tree, level, place, digest): all nodes above; ``root``."""

    leaves: DataFrame
    nodes: DataFrame
    root: str


def row_digest(fields: list[str] = FIELDS, **changed: Column) -> Column:
    """The SHA-256 of a row: each field's length in bytes, a colon and its value, or ``-`` for a null.

    ``changed`` gives other values for some fields.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded_root(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest and its proof lead to; another digest leads elsewhere."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest,
                       lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _digest(nodes: Iterable[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _sizes(size: int) -> Iterator[int]:
    """The number of nodes on each level below a tree's root."""
    while size > 1:
        yield size
        size = -(-size // FANOUT)


def _run(place: int, size: int) -> range:
    """The places that share a parent with ``place``."""
    start = place - place % FANOUT
    return range(start, min(start + FANOUT, size))


def _placed(rows: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree, the tree's size, and place and size one tree higher.

    The leaves are sorted by range. Only one row for each slice and tree takes part in the running sums.
    """
    order = ["tree", "doc_id", "leaf"]
    sliced = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    sliced = sliced.withColumn("slice", F.shiftright("at", 33))
    runs = sliced.groupBy("tree", "slice").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "slice", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"),
                       (F.dense_rank().over(Window.orderBy("tree")) - 1).cast("long").alias("top_place"))
    return sliced.join(runs, ["tree", "slice"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "slice", "shift")


def _grow(level: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Build the nodes of up to BLOCK_LEVELS levels above a block of neighbouring ones."""
    def grow(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        nodes, size, start = block.column("digest").to_pylist(), block.column("size")[0].as_py(), block.column("place")[0].as_py()
        rows = []
        for up in range(1, BLOCK_LEVELS + 1):
            if size == 1:
                break
            nodes = [_digest(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
            size, start = -(-size // FANOUT), start // FANOUT
            rows += [(key[0].as_py(), level + up, start + i, digest, size) for i, digest in enumerate(nodes)]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64()))],
                        names=["tree", "level", "place", "digest", "size"])
    return grow


def _nodes(below: DataFrame) -> DataFrame:
    """All nodes (tree, level, place, digest, size of the level) of the trees whose leaves are given likewise."""
    level, parts = 0, [below]
    while not below.isEmpty():
        grown = stored(below.groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(
            _grow(level), "tree string, level int, place long, digest string, size long"), "manifest-nodes")
        level += BLOCK_LEVELS
        parts.append(grown)
        below = grown.where((F.col("level") == level) & (F.col("size") > 1))
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    return nodes


def build_manifest(docs: DataFrame, fields: list[str] = FIELDS, group: str = "lang", keep: dict[str, Column] | None = None) -> Manifest:
    """The manifest of all rows of ``docs``, by their ``fields``.

    Groups are ordered by their bytes, null first, and rows within a group by doc_id, null first, then by digest; so
    repeated and null ids have a fixed place, too. ``keep`` names further values to carry with the leaves. A group
    of one row has the row's digest as its root, and so has a single group. A table without rows has the digest
    of an empty text as its root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), "doc_id", row_digest(fields).alias("leaf"), *[c.alias(name) for name, c in (keep or {}).items()])
    leaves = stored(_placed(rows), "manifest-leaves")
    node = [F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"), "size"]
    nodes = _nodes(leaves.select("tree", *node))
    groups = leaves.select("tree", "top_place").distinct().join(nodes.where("size = 1"), "tree")
    top = stored(groups.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("top_place").alias("place"), "digest",
                               F.lit(groups.count()).cast("long").alias("size")), "manifest-groups")
    above = _nodes(top)
    root = above.where("size = 1").select("digest").first()
    return Manifest(leaves, nodes.unionByName(above).select("tree", "level", "place", "digest"), root[0] if root else _digest([]))


def _missing(places: set[int], sizes: Iterable[int]) -> Iterator[tuple[int, int]]:
    """(level, place) of the nodes that lead from ``places`` to the root and don't follow from them; each once."""
    for level, size in enumerate(sizes):
        parents = {place // FANOUT for place in places}
        yield from ((level, p) for parent in parents for p in _run(parent * FANOUT, size) if p not in places)
        places = parents


def _known(nodes: dict[int, str], fetched: dict[int, dict[int, str]], sizes: Iterable[int]) -> Iterator[tuple[int, dict[int, str]]]:
    """(size, nodes by place) of every level below the root, derived from the lowest one and the fetched nodes."""
    for level, size in enumerate(sizes):
        nodes = nodes | fetched.get(level, {})
        yield size, nodes
        nodes = {place // FANOUT: _digest(nodes[p] for p in _run(place, size)) for place in nodes if place % FANOUT == 0}


def _steps(place: int, levels: list[tuple[int, dict[int, str]]]) -> Iterator[dict[str, str]]:
    """What stands before and after a node on its way up."""
    for size, nodes in levels:
        run = _run(place, size)
        yield {"before": "".join(nodes[p] for p in run if p < place), "after": "".join(nodes[p] for p in run if p > place)}
        place //= FANOUT


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Proofs for some or all of ``manifest.leaves``, which keep their columns.

    Adds ``subroot``, the root of the row's group, ``root``, and ``proof``: for each level on the way up, the digests
    before and after the row's own node. ``folded_root`` turns a digest and a proof into the root.
    """
    leaves = (manifest.leaves if leaves is None else leaves).withColumn("block", F.floor(F.col("place") / BLOCK))
    n_groups = manifest.nodes.where((F.col("tree") == TOP) & (F.col("level") == 0)).count()
    root = manifest.root

    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        tree, top = key[0].as_py(), block.column("top_place")[0].as_py()
        asked = [(tree, *at) for at in _missing(set(block.column("place").to_pylist()), _sizes(block.column("size")[0].as_py()))]
        asked += [(TOP, *at) for at in _missing({top}, _sizes(n_groups))]
        columns = list(zip(*asked)) or [[]] * 3
        return pa.table([pa.array([key[0].as_py()] * len(asked), pa.string()), pa.array([key[1].as_py()] * len(asked), pa.int64()),
                         *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64())))],
                        names=["of", "block", "tree", "level", "place"])

    def expand(key: tuple[pa.Scalar, ...], block: pa.Table, fetched: pa.Table) -> pa.Table:
        held: dict[str, dict[int, dict[int, str]]] = {}
        for node in fetched.to_pylist():
            held.setdefault(node["tree"], {}).setdefault(node["level"], {})[node["place"]] = node["digest"]
        places, digests = block.column("place").to_pylist(), block.column("leaf").to_pylist()
        size = block.column("size")[0].as_py() if places else 0
        inner = list(_known(dict(zip(places, digests)), held.get(key[0].as_py(), {}), _sizes(size)))
        subroot = _digest(inner[-1][1][p] for p in range(inner[-1][0])) if inner else digests[0]
        top = block.column("top_place")[0].as_py()
        above = list(_steps(top, list(_known({top: subroot}, held.get(TOP, {}), _sizes(n_groups)))))
        proofs = [[*_steps(place, inner), *above] for place in places]
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        return (block.append_column("subroot", pa.array([subroot] * len(places))).append_column("root", pa.array([root] * len(places)))
                .append_column("proof", pa.array(proofs, pa.list_(step))))

    asked = leaves.select("tree", "block", "place", "size", "top_place").groupBy("tree", "block").applyInArrow(
        ask, "of string, block long, tree string, level int, place long")
    fetched = asked.join(manifest.nodes, ["tree", "level", "place"])
    schema = T.StructType([*leaves.schema.fields, *T.StructType.fromDDL(f"subroot string, root string, proof {PROOF_TYPE}").fields])
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("of", "block")).applyInArrow(expand, schema).drop("block")
