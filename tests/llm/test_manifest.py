"""Manifests and proofs of small made-up tables, against trees built in plain Python."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cellpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place string, digest int, tree double"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def steps(tree, place):
    for nodes in tree[:-1]:
        start = place - place % 8
        yield "".join(nodes[start:place]), "".join(nodes[place + 1:start + 8])
        place //= 8


def brute_force(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, row_digest(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    return [(id_ if known else None, leaf, tree[-1][0], top[-1][0], (*steps(tree, place), *steps(top, i)))
            for i, (name, tree) in enumerate(zip(names, trees)) for place, (known, id_, leaf) in enumerate(sorted(groups[name]))]


def made_up_rows():
    rows = [(i, "web", ["en", "de", "é", "en"][i % 4], i, f"Text {i}\n" * (i % 5)) for i in range(700)]
    rows += [(3, None, "en", None, None), (3, None, "en", None, None), (3, "web", "en", 1, "other"), (None, "x", None, 0, ""),
             (None, None, None, None, None), (1, "a", "alone", 2, "é" * 20_000), (2, "a", "", 2, "-")]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1, 1.0) for row in rows], SCHEMA)


def as_tuples(proved):
    return Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in proved.collect())


@pytest.mark.parametrize("levels_at_once", [1, 4])
def test_proofs_equal_plain_trees(spark, monkeypatch, levels_at_once):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels_at_once)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** levels_at_once)
    rows = made_up_rows()
    made = manifest.build_manifest(table(spark, rows))
    assert as_tuples(manifest.prove(made)) == Counter(brute_force(rows))


def test_some_rows_are_proved_as_among_all(spark):
    rows = made_up_rows()
    made = manifest.build_manifest(table(spark, rows))
    some = [r for r in brute_force(rows) if r[0] is not None and r[0] % 90 == 5]
    assert as_tuples(manifest.prove(made, made.leaves.where("doc_id % 90 = 5"))) == Counter(some)


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = made_up_rows()
    now = F.when(F.col("doc_id") % 7 == 0, manifest.row_digest(text=F.lit("forged"))).otherwise(manifest.row_digest())
    proved = manifest.prove(manifest.build_manifest(table(spark, rows), keep={"now": now}))
    for r in proved.select("doc_id", (manifest.folded_root("now", "proof") == F.col("root")).alias("same")).collect():
        assert r.same == (r.doc_id is None or r.doc_id % 7 != 0)


def test_tables_with_one_row_or_none(spark):
    one = manifest.build_manifest(table(spark, [(1, "a", "en", 2, "b")]))
    assert [(r.leaf, r.proof) for r in manifest.prove(one).collect()] == [(one.root, [])]
    none = manifest.build_manifest(table(spark, []))
    assert none.root == digest() and manifest.prove(none).count() == 0
