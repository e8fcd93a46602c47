"""Cheapest edits of small made-up conversations, against a search through all of them."""

import heapq
import random
import re

import pytest

from cellpulse.llm import conversation_repair
from cellpulse.llm.conversation_repair import repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int, block double"
BLANK = re.compile(r"[\x20\x09-\x0D]*")


def faults(turns):
    seen = set()
    for role, text in turns:
        if BLANK.fullmatch(text):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(turns):
    """(cost, edits' initials, repaired turns), found by trying the cheapest edits first."""
    marks = list(faults(turns))
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, i, made = heapq.heappop(queue)
        roles = "".join(role[:1] or "-" for role, _ in made)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, made
        if not re.fullmatch("s?(ua)*u?", roles) or (i, roles[-1:], len(roles) > 1) in done:
            continue
        done.add((i, roles[-1:], len(roles) > 1))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, (*made, (role, ""))))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, made))
            if marks[i] in (None, "truncated"):
                more = 5 * (marks[i] == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, (*made, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + more, audit + "R", i + 1, (*made, (role, turns[i][1]))))


def made_up_conversations(n):
    rng = random.Random(8)
    texts = ["Hi.", "Yes!", "no end", "Why?", "", " \n", "Fine. ", "é ?\r\n", "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", " "]
    return [[(rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.") for _ in range(rng.randrange(1, 14))]
            for _ in range(n)]


@pytest.mark.parametrize("block", [1, 3, 256])
def test_edits_equal_a_search_through_all(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "SMALLEST_BLOCK", block)
    talks = made_up_conversations(120)
    rows = [(i, t, *turn, "clash", 1, 1.0) for i, talk in enumerate(talks) for t, turn in enumerate(talk)]
    edited = repair_conversations(spark.createDataFrame(rows, SCHEMA)).cache()
    made = {}
    for r in sorted(repaired_turns(edited).collect(), key=lambda r: (r.place, r.nth)):
        made.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {}
    for r in sorted(edited.collect(), key=lambda r: r.place):
        found.setdefault(r.conv_id, []).append(r)
    for i, talk in enumerate(talks):
        cost, audit, turns = cheapest(talk)
        assert [r.fault for r in found[i]] == list(faults(talk))
        assert "".join(r.edits for r in found[i]).translate(str.maketrans("UAua", "RRII")) == audit
        assert sum(r.cost for r in found[i]) == cost
        assert tuple(made.get(i, ())) == turns


def test_nulls_ties_and_long_conversations(spark):
    rows = [(None, 0, "user", "Hi."), (None, None, None, "x" * 50_000 + "."), (1, 0, "user", None), (2, 5, "user", "Same."), (2, 5, "user", "Same."),
            (2, 5, "assistant", "Same.")]
    rows += [(3, t, ["user", "assistant"][t % 2], f"{t}.") for t in range(3000)]
    edited = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    edits = {}
    for r in sorted(edited, key=lambda r: r.place):
        edits[r.conv_id] = edits.get(r.conv_id, "") + r.edits
    assert edits == {None: "UA", 1: "D", 2: "UAD", 3: "K" * 3000}
    assert len(edited) == len(rows)


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired_turns(repair_conversations(empty)).count() == 0
