"""Repaired conversations against all edits of short ones and a message-by-message search of longer ones."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from itertools import product

import pytest

from dataloom.llm import conversation_repair

SPACE = " \t\n\v\f\r"
INSERTS = ["", "u", "a", "ua", "au"]


def fault(role, text, seen):
    if not (text or "").strip(SPACE):
        return "b"
    if (role, text) in seen:
        return "d"
    return "-" if text.rstrip(SPACE)[-1] in ".!?" else "t"


def search(messages):
    """Cheapest cost and first initials over ``(role initial, fault)`` pairs, one message at a time."""
    @lru_cache(None)
    def best(at, state, inserted):
        found = [(0, "", ())] if at == len(messages) and state in (0, 3) else []
        wanted, after = ("u", "u", "a", "u")[state], (2, 2, 3, 2)[state]

        def add(cost, initial, change, rest):
            found.append((cost + rest[0], initial + rest[1], (change, *rest[2])))

        if inserted < 3:
            add(5, "I", wanted, best(at, after, inserted + 1))
        if at < len(messages):
            role, wrong = messages[at]
            add(2, "D", "", best(at + 1, state, 0))
            if wrong not in "bd":
                price = 5 * (wrong == "t")
                if role == wanted or (role == "s" and state == 0):
                    add(price, "K", "keep", best(at + 1, 1 if role == "s" else after, 0))
                add(price + 1, "R", wanted.upper(), best(at + 1, after, 0))
        return min(found) if found else (10 ** 6, "", ())

    for at in reversed(range(len(messages))):  # keeps the recursion shallow
        for state in range(4):
            best(at, state, 0)
    return best(0, 0, 0)


def all_edits(messages):
    """Cheapest cost and first initials by trying everything."""
    best = (10 ** 6, "")
    choices = [["D"] if wrong in "bd" else ["D", "K", "u", "a"] for _, wrong in messages]
    for inserts in product(INSERTS, repeat=len(messages) + 1):
        for edits in product(*choices):
            roles, audit, cost = "", "", 0
            for (role, wrong), edit, new in zip([*messages, ("", "")], [*edits, ""], inserts):
                roles, audit, cost = roles + new, audit + "I" * len(new), cost + 5 * len(new)
                if edit:
                    roles += {"D": "", "K": role}.get(edit, edit)
                    audit += edit if edit in "DK" else "R"
                    cost += {"D": 2, "K": 0}.get(edit, 1) + 5 * (wrong == "t" and edit != "D")
            if (cost, audit) < best and re.fullmatch("(s?(ua)+)?", roles):
                best = (cost, audit)
    return best


def report(messages):
    """The expected row of one conversation, ``(turn, role, text)`` in the order of the table."""
    messages = sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0))
    seen, marks = set(), []
    for _, role, text in messages:
        initial = role[:1] if role and role[0] in "sua" else "x"
        marks.append((initial, fault(role, text, seen)))
        seen.add((role, text))
    cost, audit, changes = search(tuple(marks))
    lines, at = [], 0
    for change in changes:
        role, text = ("", "") if change in ("u", "a") else messages[at][1:]
        at += change not in ("u", "a")
        if change:
            lines.append(f"{ {'u': 'user', 'a': 'assistant'}.get(change.lower(), role)}:{text}")
    turns = {m[0] for m in messages} - {None}
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[sum(f == x for _, f in marks) for x in "bdt"], illegal,
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_block_tables_equal_all_edits():
    rng = random.Random(2)
    for _ in range(60):
        marks = [(rng.choice("suax"), rng.choice("---bdt")) for _ in range(rng.randint(0, 3))]
        want = all_edits(marks)
        assert search(tuple(marks))[:2] == want
        if marks:
            codes = conversation_repair._edit_codes(*("".join(side) for side in zip(*marks)), 0, 0, True)
            assert re.sub("[UA]", "R", re.sub("[ua]", "I", "".join(codes))) == want[1]


@pytest.mark.parametrize("partitions", [1, 7])
def test_report_equals_a_search_by_message(spark, partitions):
    rng = random.Random(4)
    texts = ["yes.", "yes", "no!", "", " \n", None, "long " * 20_000 + "end.", "Ω?\n", "a. "]  # made-up messages
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    talks = {i: [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 12))] for i in range(60)}
    talks[None] = [(None, "user", "a."), (None, "user", "a.")]
    talks[99] = [(i // 2, rng.choice(roles), f"{i} {rng.choice(texts[:4])}") for i in range(700)]  # over several parts
    rows = [(i, *m, 1) for i, ms in talks.items() for m in ms]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").coalesce(1)
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": False}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        parts = conversation_repair._parts(conversation_repair._ordered(df)).where("conv_id = 99").count()
        got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(df).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert (parts > 1) == (partitions > 1)
    assert got == {i: report(ms) for i, ms in talks.items()}


def test_repaired_messages_take_turns(spark):
    rows = [(1, 0, "assistant", "a."), (1, 1, "assistant", "b."), (1, 2, "user", "c"), (2, 0, "user", " ")]
    got = conversation_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.conv_id, r.role, r.text, r.edit) for r in got.orderBy("conv_id", "place", "step").collect()] == [
        (1, "user", "a.", "retitle"), (1, "assistant", "b.", "keep")]
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair(empty).collect() == []
    assert conversation_repair.repair_report(empty).collect() == []
