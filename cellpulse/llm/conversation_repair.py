"""Find the cheapest edits that turn each conversation into an orderly one.

An orderly conversation is empty, or an optional system turn and then user and assistant in turn, the
assistant last. Turns can be kept, given another role or deleted, and empty turns can be inserted.

Finding the edits takes the costs from every turn to the end, for each state that a conversation can be in.
Holding them for a whole conversation would take memory for all its turns, so they are held at checkpoints
only, about as many as there are turns between two of them. The turns between two checkpoints form a block.
Each block first tells what crossing it costs from state to state. From those, going backwards, follow the costs
at the checkpoints. Then each block works out its own costs again and walks forward along the cheapest edits.
Blocks do both on their own, so a conversation of any length spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.session import stored

# What a conversation holds so far: nothing, a system turn alone, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the state after a new user or assistant turn
KEEPS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
AT_END = (0, 2 * INSERT, INSERT, 0)  # what completes a conversation from each state
FAR = 10 ** 15
SMALLEST_BLOCK = 256
SPACE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]


def _edits(code: str, state: int) -> Iterator[tuple[str, str, int, int]]:
    """(initial, code, cost, next state) of every way to treat a turn.

    Turns are coded by role: s, u, a or o for others, in upper case if truncated, and x for those that must go.
    """
    yield "D", "D", DELETE, state
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        if (kept := KEEPS.get((code.lower(), state))) is not None:
            yield "K", "K", extra, kept
        yield "R", "UA"[NEXT[state] == ASSISTANT], REROLE + extra, NEXT[state]


@lru_cache(maxsize=100_000)
def _before(code: str, after: Costs) -> Costs:
    """The least cost to the end from each state before a turn, given those after it."""
    treated = [min(cost + after[then] for _, _, cost, then in _edits(code, state)) for state in STATES]
    once = [min(treated[state], INSERT + treated[NEXT[state]]) for state in STATES]
    return tuple(min(treated[state], INSERT + once[NEXT[state]]) for state in STATES)


def _back(codes: str, costs: Costs) -> Iterator[Costs]:
    """The costs before each turn, the last turn first.

    The smallest cost is taken out while going, so that the same few cost tables come up again and again.
    """
    total = 0
    for code in reversed(codes):
        least = min(costs)
        costs, total = _before(code, tuple(c - least for c in costs)), total + least
        yield tuple(c + total for c in costs)


def crossing(codes: str) -> list[list[int]]:
    """For each state after a block, the least cost to get there from each state before it."""
    found = []
    for end in STATES:
        costs = tuple(0 if state == end else FAR for state in STATES)
        for costs in _back(codes, costs):
            pass
        found.append(list(costs))
    return found


def checkpoints(crossings: list[list[list[int]]]) -> list[Costs]:
    """The costs after each block of a conversation."""
    costs, found = AT_END, []
    for block in reversed(crossings):
        found.append(costs)
        costs = tuple(min(block[end][state] + costs[end] for end in STATES) for state in STATES)
    return found[::-1]


def walk(codes: str, after: Costs, last: bool) -> list[tuple[str, int]]:
    """From each state before a block: the codes of the cheapest edits and the state after them.

    Of equally cheap edits, those whose initials come first in ASCII are taken.
    """
    costs = [*list(_back(codes, after))[::-1], after]
    found = []
    for state in STATES:
        edits = []
        for i, code in enumerate(codes):
            while True:
                options = [(initial, edit, then, True) for initial, edit, cost, then in _edits(code, state)
                           if cost + costs[i + 1][then] == costs[i][state]]
                if INSERT + costs[i][NEXT[state]] == costs[i][state]:
                    options.append(("I", "ua"[NEXT[state] == ASSISTANT], NEXT[state], False))
                _, edit, state, done = min(options)
                edits.append(edit)
                if done:
                    break
        while last and AT_END[state]:
            state = NEXT[state]
            edits.append("ua"[state == ASSISTANT])
        found.append(("".join(edits), state))
    return found


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array(map(crossing, batch.column("codes").to_pylist()), pa.list_(pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), batch.column("block"), found], names=["conversation", "block", "crossing"])


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, blocks in zip(*(batch.column(c).to_pylist() for c in ("conversation", "blocks"))):
            found = checkpoints([b["crossing"] for b in blocks])
            rows += [(conversation, b["block"], list(costs), b is blocks[-1]) for b, costs in zip(blocks, found)]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.list_(pa.int64()), pa.bool_()))],
                                         names=["conversation", "block", "after", "last"])


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [walk(codes, tuple(after), last) for codes, after, last in zip(*(batch.column(c).to_pylist() for c in ("codes", "after", "last")))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation"), batch.column("block"), batch.column("first"),
             pa.array([[edits for edits, _ in w] for w in found], pa.list_(pa.string())),
             pa.array([[state for _, state in w] for w in found], pa.list_(pa.int32()))],
            names=["conversation", "block", "first", "edits", "ends"])


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, blocks in zip(*(batch.column(c).to_pylist() for c in ("conversation", "blocks"))):
            state = NOTHING
            for block in blocks:
                rows.append((conversation, block["block"], state))
                state = block["ends"][state]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32()))],
                                         names=["conversation", "block", "start"])


def _by_conversation(blocks: DataFrame, value: str) -> DataFrame:
    return blocks.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("block", value))).alias("blocks"))


def _numbered(turns: DataFrame) -> DataFrame:
    """All turns in order, numbered by ``place``, with their block."""
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    turns = turns.select(key.alias("conversation"), "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    turns = turns.withColumn("text_key", F.md5("text"))
    order = ["conversation", "turn", "role", "text_key"]
    placed = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")
    longest = placed.groupBy("conversation").count().agg(F.max("count")).first()[0] or 0
    return placed.withColumn("block", F.expr(f"place div {max(SMALLEST_BLOCK, int(longest ** 0.5))}"))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's first fault: blank, duplicate or truncated, else null."""
    same = ["conversation", "role", "text_key"]
    # First places are sought within blocks, then among blocks, so that many copies don't meet in one task.
    firsts = turns.groupBy(*same, "block").agg(F.min("place").alias("first")).withColumn("first", F.min("first").over(Window.partitionBy(*same)))
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", "blank").when(F.col("first") < F.col("place"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return turns.join(firsts, [*same, "block"]).withColumn("fault", fault).drop("first")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits for the turns (conv_id, turn, role, text) of each conversation.

    Returns one row per turn: conv_id, turn, role, text, ``place`` (ascending within a conversation), ``fault`` (blank, duplicate,
    truncated or null), ``edits`` and ``cost``. ``edits`` treats the turn: K keeps it, D deletes it, U and A make it one of the
    user or the assistant. A u or a before it inserts an empty turn of the user or the assistant there; after it, at
    the end.

    A new role costs 1, a deletion 2, an inserted turn 5, and a truncated turn that stays 5 more. Blank turns and repeats of an
    earlier role and text are always deleted. Of equally cheap edits, the first ones in the order delete, insert, keep, new
    role are taken.

    Turns are taken by ``turn``, nulls first, then by role and a digest of the text. A null role or text counts as one space.
    Rows with a null conv_id form one conversation. Other columns are ignored.
    """
    turns = stored(_with_faults(_numbered(turns)), "turns-with-faults")
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNull(), role).otherwise("x")
    ordered = F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))
    blocks = stored(turns.groupBy("conversation", "block").agg(F.min("place").alias("first"), ordered.alias("turns")).select(
        "conversation", "block", "first", F.array_join("turns.code", "").alias("codes")), "turn-blocks")

    at = "conversation string, block long"
    crossings = _by_conversation(blocks.mapInArrow(_crossings, f"{at}, crossing array<array<long>>"), "crossing")
    costs = crossings.mapInArrow(_checkpoints, f"{at}, after array<long>, last boolean")
    walks = stored(blocks.join(costs, ["conversation", "block"]).mapInArrow(
        _walks, f"{at}, first long, edits array<string>, ends array<int>"), "turn-edits")
    starts = _by_conversation(walks, "ends").mapInArrow(_starts, f"{at}, start int")
    edits = walks.join(starts, ["conversation", "block"]).select(
        "first", F.posexplode(F.regexp_extract_all(F.get("edits", "start"), F.lit("[ua]*[KDUA](?:[ua]+$)?"), F.lit(0))).alias("i", "edits"))
    edits = edits.select((F.col("first") + F.col("i")).alias("place"), "edits")
    stays = ~F.col("edits").contains("D")
    cost = (INSERT * F.regexp_count("edits", F.lit("[ua]")) + F.when(stays, REROLE * F.regexp_count("edits", F.lit("[UA]"))).otherwise(DELETE)
            + F.when(stays & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0))
    return turns.join(edits, "place").select("conv_id", "turn", "role", "text", "place", "fault", "edits", cost.cast("long").alias("cost"))


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, from the rows of ``repair_conversations``.

    Returns (conv_id, place, nth, role, text); place and nth together give their order.
    """
    each = edited.select("*", F.posexplode(F.split("edits", "(?<=.)(?=.)")).alias("nth", "edit")).where("edit <> 'D'")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return each.select("conv_id", "place", "nth", role.alias("role"), text.alias("text"))
