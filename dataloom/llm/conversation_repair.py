"""Repair of conversations: the cheapest edits that leave user and assistant taking turns.

A repaired conversation is empty, or has an optional system message and then one or more
pairs of user and assistant.  Each message is kept, given another role or deleted, and
empty messages may be inserted, at the prices below.

The cheapest way from each state of a conversation to its end is a vector of four costs.
Less their minimum, only a few different vectors occur, so the vector before a block of
``BLOCK`` messages follows from the one after it by a look-up in a table made beforehand,
one entry for each possible block.  Conversations are read block by block from their end.
Then the blocks are expanded, each from the vector after it, to choose the edits from the
start: of equally cheap ones those whose initials come first in ASCII order.

Messages are sorted over range partitions, so that even one very long conversation is
spread over many tasks.  A part of a conversation doesn't know what follows it; it works out
the answer for every vector, and the few parts of each conversation are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataloom.session import materialize

BLOCK = 4
RETITLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # what edits cost, and what leaving a cut-off message does

SPACE = r"\x20\x09-\x0D"
# states: at the start, after the system message, after a user, after an assistant.
# In each state one role can be inserted or given, and leads to the next state.
_WANTED, _NEXT, _ENDS = "uuau", (2, 2, 3, 2), (True, False, False, True)
_ROLES = {"u": "user", "a": "assistant"}
# a message as a number: its role, 4 more if it is cut off, 8 if it has to go; 9 stands for no message
_NUMBERS = {(role, fault): 8 if fault in "bd" else at + 4 * (fault == "t") for at, role in enumerate("suax") for fault in "-bdt"}
_NONE = 9


def _edits(message: int, state: int) -> list[tuple[str, str, int, int]]:
    """Edits that deal with a message, in the order of their initials: initial, code, cost and state after it."""
    edits = [("D", "D", DELETE, state)]
    if message != 8:
        role, cut = "suax"[message % 4], CUT_OFF * (message > 3)
        if role == _WANTED[state] or (role == "s" and state == 0):
            edits.append(("K", "K", cut, 1 if role == "s" else _NEXT[state]))
        edits.append(("R", _WANTED[state].upper(), RETITLE + cut, _NEXT[state]))
    return edits


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _before(message: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs to the end before a message, from those after it."""
    if message == _NONE:
        return after
    return _with_inserts([min(cost + after[to] for _, _, cost, to in _edits(message, state)) for state in range(4)])


def _less_minimum(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=1)
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All vectors, that of a conversation's end first, and the vector before each block for each one after it."""
    vectors = [_less_minimum(_with_inserts([0 if end else 99 for end in _ENDS]))]
    steps = []
    for vector in vectors:  # grows while it is read
        steps.append([_less_minimum(_before(message, vector)) for message in range(10)])
        vectors += [v for v in dict.fromkeys(steps[-1]) if v not in vectors]
    number = {vector: at for at, vector in enumerate(vectors)}
    one = np.array([[number[v] for v in row] for row in steps], np.int16).T
    table = one
    for _ in range(BLOCK - 1):  # a message more in front
        table = one[:, table].reshape(-1, len(vectors))
    return vectors, table


@lru_cache(maxsize=200_000)
def _expanded(block: int, after: int) -> tuple[tuple[tuple[str, ...], int], ...]:
    """For each state before a block: the code of each message's edits, and the state after the block."""
    messages = [block // 10 ** i % 10 for i in reversed(range(BLOCK))]
    costs = [_tables()[0][after]]
    for message in reversed(messages):
        costs.append(_before(message, costs[-1]))
    costs.reverse()
    out = []
    for state in range(4):
        codes = []
        for message, now, then in zip(messages, costs, costs[1:]):
            code = ""
            while message != _NONE:
                delete, *others = _edits(message, state)
                insert = ("I", _WANTED[state], INSERT, _NEXT[state])
                initial, letter, _, state = next(
                    edit for edit in (delete, insert, *others)
                    if edit[2] + (now if edit is insert else then)[edit[3]] == now[state])
                code += letter
                if initial != "I":
                    codes.append(code)
                    break
        out.append((tuple(codes), state))
    return tuple(out)


def _blocks(roles: str, faults: str) -> list[int]:
    messages = [_NONE] * (-len(roles) % BLOCK) + [_NUMBERS[pair] for pair in zip(roles, faults)]
    return (np.array(messages).reshape(-1, BLOCK) @ 10 ** np.arange(BLOCK)[::-1]).tolist()


def _edit_codes(roles: str, faults: str, after: int, state: int, last: bool) -> list[str]:
    """For each message the code of its edits: ``u, a`` inserted before it, then ``D, K, U`` or ``A``."""
    table, blocks, afters = _tables()[1], _blocks(roles, faults), []
    for block in reversed(blocks):
        afters.append(after)
        after = table[block, after]
    codes = []
    for block, after in zip(blocks, reversed(afters)):
        found, state = _expanded(block, int(after))[state]
        codes += found
    while last and not _ENDS[state]:
        codes[-1] += _WANTED[state]
        state = _NEXT[state]
    return codes


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For parts of conversations: the vector before, and the states after, for every vector after and state before."""
    vectors, table = _tables()
    for batch in batches:
        befores, states = [], []
        for roles, faults in zip(batch["roles"].to_pylist(), batch["faults"].to_pylist()):
            blocks, after = _blocks(roles, faults), np.arange(len(vectors))
            afters = []
            for block in reversed(blocks):
                afters.append(after)
                after = table[block, after]
            befores.append(after.tolist())
            state = [[0, 1, 2, 3] for _ in vectors]
            for block, after in zip(blocks, reversed(afters)):
                state = [[_expanded(block, a)[s][1] for s in now] for a, now in zip(after.tolist(), state)]
            states.append([s for now in state for s in now])
        yield pa.record_batch({"conv_id": batch["conv_id"], "part": batch["part"],
                               "role": pa.array([roles[-1] for roles in batch["roles"].to_pylist()], pa.string()),
                               "befores": pa.array(befores, pa.list_(pa.int32())), "states": pa.array(states, pa.list_(pa.int32()))})


def _chained(table: pa.Table) -> pa.Table:
    """What surrounds each part of one conversation: the vector after it, the state and the role before it."""
    parts = sorted(table.to_pylist(), key=lambda row: row["part"])
    after = 0
    for row in reversed(parts):
        row["after"], after = after, row["befores"][after]
    state, role = 0, ""
    for row in parts:
        row["state"], row["role_before"] = state, role
        state, role = row["states"][row["after"] * 4 + state], row["role"]
    for row in parts:
        row["last"] = row is parts[-1]
    schema = pa.schema([("conv_id", table.schema.field("conv_id").type), ("part", pa.int32()), ("after", pa.int32()),
                        ("state", pa.int32()), ("role_before", pa.string()), ("last", pa.bool_())])
    return pa.Table.from_pylist(parts, schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        codes = list(map(_edit_codes, rows["roles"], rows["faults"], rows["after"], rows["state"], rows["last"]))
        illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(before + roles, (before + roles)[1:]))
                   for before, roles in zip(rows["role_before"], rows["roles"])]
        yield pa.record_batch({"conv_id": batch["conv_id"], "part": batch["part"], "places": batch["places"],
                               "codes": pa.array(codes, pa.list_(pa.string())), "illegal": pa.array(illegal, pa.int64())})


def _ordered(conversations: DataFrame) -> DataFrame:
    """The messages with ``place``, their order in the whole table, and ``part``, the task that sorted them."""
    rows = conversations.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "row"]
    return materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()).drop("row"), "messages")


def _parts(messages: DataFrame) -> DataFrame:
    """One row for each conversation and part: a letter for the role and one for the fault of each message."""
    initial = F.substring("role", 1, 1)
    text = F.coalesce("text", F.lit(""))
    known = messages.select(
        "conv_id", "part", "place", "role", F.sha2(text, 256).alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (~text.rlike(f"[^{SPACE}]")).alias("blank"), (~text.rlike(rf"[.!?][{SPACE}]*+\z")).alias("cut_off"))
    # the first message with a text stays unmarked by joining on its place, which is unique
    first = known.where("not blank").groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    marked = known.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("cut_off"), "t").otherwise("-")
    listed = (marked.groupBy("conv_id", "part")
              .agg(F.sort_array(F.collect_list(F.struct("place", "initial", fault.alias("fault")))).alias("m")))
    return materialize(listed.select("conv_id", "part", F.col("m.place").alias("places"), F.array_join("m.initial", "").alias("roles"),
                                     F.array_join("m.fault", "").alias("faults")), "conversation-parts")


def _same(a: DataFrame, b: DataFrame, *keys: str) -> list[Column]:
    """Equality of keys that takes null as a value."""
    return [a[key].eqNullSafe(b[key]) for key in keys]


def _edits_of_parts(parts: DataFrame) -> DataFrame:
    """``parts`` with ``codes``, the edits of each message, and ``illegal``, the pairs of roles that can't follow each other."""
    id_type = parts.schema["conv_id"].dataType.simpleString()
    several = parts.groupBy("conv_id").count().where("count > 1").select("conv_id")
    cut = parts.join(several, _same(parts, several, "conv_id"), "left_semi").select("conv_id", "part", "roles", "faults")
    outcomes = cut.mapInArrow(_outcomes, f"conv_id {id_type}, part int, role string, befores array<int>, states array<int>")
    around = outcomes.groupBy("conv_id").applyInArrow(
        _chained, f"conv_id {id_type}, part int, after int, state int, role_before string, last boolean")
    known = parts.join(around, _same(parts, around, "conv_id", "part"), "left").select(
        parts["conv_id"], parts["part"], "places", "roles", "faults", F.coalesce("after", F.lit(0)).alias("after"),
        F.coalesce("state", F.lit(0)).alias("state"), F.coalesce("role_before", F.lit("")).alias("role_before"),
        F.coalesce("last", F.lit(True)).alias("last"))
    return materialize(known.mapInArrow(_edited, f"conv_id {id_type}, part int, places array<long>, codes array<string>, illegal long"), "edits")


def _repaired(messages: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, step, role, text, edit`` of the messages that repaired conversations have."""
    code = edits.select(F.explode(F.arrays_zip(F.col("places").alias("place"), F.col("codes").alias("code"))).alias("e")).select("e.*")
    steps = code.where("code <> 'D'").select("place", F.posexplode(F.split("code", "")).alias("step", "letter")).where("letter <> 'D'")
    given = F.when(F.lower("letter") == "u", _ROLES["u"]).when(F.lower("letter") == "a", _ROLES["a"])
    edit = F.when(F.col("letter") == "K", "keep").when(F.col("letter").isin("U", "A"), "retitle").otherwise("insert")
    return messages.join(steps, "place").select(
        "conv_id", "place", "step", F.coalesce(given, "role").alias("role"),
        F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text")).alias("text"), edit.alias("edit"))


def repair(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, step, role, text, edit``: the messages of the repaired conversations.

    ``conversations`` has ``conv_id, turn, role, text``; other columns aren't read.  Messages
    are ordered by turn, nulls first, then as they come in the table; in the result by
    ``place`` and ``step``.  ``edit`` is ``keep``, ``retitle`` or ``insert``.  Blank messages,
    nulls included, and those that repeat the role and text of an earlier one are always
    deleted.  Roles go by their first letter; a null role has none.  A null id is one
    conversation.  An empty table gives an empty result.
    """
    messages = _ordered(conversations)
    return _repaired(messages, _edits_of_parts(_parts(messages)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the messages of each conversation, which come sorted."""
    current, digest, id_type = None, None, None
    for batch in batches:
        id_type = batch.schema.field("conv_id").type
        ids, found = [], []
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if digest is None or conv_id != current:
                if digest is not None:
                    ids.append(current)
                    found.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.record_batch({"conv_id": pa.array(ids, id_type), "digest": pa.array(found, pa.string())})
    if digest is not None:
        yield pa.record_batch({"conv_id": pa.array([current], id_type), "digest": pa.array([digest.hexdigest()], pa.string())})


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation with its faults and its repair; see ``repair`` for the input.

    ``gaps``: turns missing between the first and the last; ``blank, duplicate, truncated``:
    messages by their first fault; ``illegal``: neighbours whose roles can't follow each
    other; ``cost`` of the repair; ``audit``: the initials of its edits Keep, Rerole, Delete
    and Insert; ``repaired_sha256``: digest of the repaired messages as ``role:text`` lines.
    The digest is made in one pass over each conversation, as SHA-256 can't be split.
    """
    messages = _ordered(conversations)
    parts = _parts(messages)
    edits = _edits_of_parts(parts)
    id_type = parts.schema["conv_id"].dataType.simpleString()
    turns = messages.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    count = lambda text, letter: F.length(text) - F.length(F.replace(text, F.lit(letter), F.lit("")))
    faults = parts.groupBy("conv_id").agg(
        *[F.sum(count(F.col("faults"), letter)).alias(name) for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))])
    audit = F.translate(F.array_join("codes", ""), "uaUA", "IIRR")
    left = F.zip_with("codes", F.split("faults", ""), lambda code, fault: F.when((fault == "t") & ~code.contains("D"), CUT_OFF).otherwise(0))
    joined = edits.join(parts.select("conv_id", "part", "faults"), _same(edits, parts, "conv_id", "part")).select(
        edits["conv_id"], edits["part"], "illegal", audit.alias("audit"), F.aggregate(left, F.lit(0).cast("long"), lambda a, b: a + b).alias("left"))
    price = F.sum(F.col("left") + RETITLE * count(F.col("audit"), "R") + DELETE * count(F.col("audit"), "D") + INSERT * count(F.col("audit"), "I"))
    repaired = joined.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), price.alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], "").alias("audit"))
    lines = _repaired(messages, edits).select("conv_id", "place", "step", F.concat(F.coalesce("role", F.lit("")), F.lit(":"), "text").alias("line"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
               .mapInArrow(_digests, f"conv_id {id_type}, digest string"))
    return (turns.join(faults, _same(turns, faults, "conv_id")).join(repaired, _same(turns, repaired, "conv_id"))
            .join(digests, _same(turns, digests, "conv_id"), "left")
            .select(turns["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
