"""Groups of similar documents among small made-up texts, against all pairs."""

import random
import re

import numpy as np
import pytest

from cellpulse.llm import ngram_join
from cellpulse.llm.ngram_join import connecting_links, similar_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "One", "one two", "a b c d", "A B c\nd", "x y z\x1cw", "日本 語 é", "w" * 5000, "w " * 30_000]


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(ids, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((ids[i] for i in range(len(ids)) if group[i] == g and ids[i] is not None), default=None) for g in set(group)}
    return sorted(((ids[i], len(sets[i]), first[group[i]]) for i in range(len(ids))), key=str)


def made_up_texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(4, 200)) + passage * rng.randint(0, 1)
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):  # near copies, some of them too far
            words = list(words)
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts + texts[:20] + ODD_TEXTS


@pytest.mark.parametrize("shingles_at_once", [1_000_000, 300])
def test_groups_equal_brute_force(spark, monkeypatch, shingles_at_once):
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", shingles_at_once)
    texts = made_up_texts()
    ids = [[i, None, 7][(i % 40 == 1) + 2 * (i % 40 == 2)] for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "clash", 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, set_key string, n int, linked string")
    found = sorted((tuple(r) for r in similar_documents(docs).collect()), key=str)
    assert found == brute_force(ids, texts)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trees_connect_what_links_connect():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, rng.integers(1, 300)).astype(np.uint64)
        for _ in range(rng.integers(1, 6)):
            base = np.where(rng.random(len(base)) < 0.05, rng.integers(0, 2**63, len(base)).astype(np.uint64), base)
            sets.append(np.unique(base))
    linked = np.arange(len(sets))
    for a, b in connecting_links(sets, linked, 85):
        linked[linked == linked[b]] = linked[a]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 85 * (len(a) + len(b) - shared):
                assert linked[i] == linked[j]
