"""Lineage mining checked against a token-by-token reading of the same rules."""

from __future__ import annotations

import re

from dataloom.plans import querylog
from dataloom.sources.tables import read_table

from test_querylog_flow import py_statements

TOKEN = re.compile(r"""'[^']*'|"[^"]*"|[^\W\d][\w$]*|\d+(?:\.\d+)?|\$\$|\*/|/\*|--|\S""", re.UNICODE)
KEYWORDS = {"where", "join", "on", "left", "right", "inner", "full", "cross", "group", "order", "limit", "union",
            "natural"}


def tokens(stmt: str) -> list[str]:
    blanked = re.sub(r"'[^']*'", "''", stmt)
    return TOKEN.findall(blanked)


def is_ident(t: str) -> bool:
    return bool(t) and (t.startswith('"') and t.endswith('"') and len(t) > 2 or re.match(r"[^\W\d][\w$]*$", t))


def name_at(toks, i):
    """(name, next index) of an identifier with an optional '.part', or (None, i)."""
    if i >= len(toks) or not is_ident(toks[i]):
        return None, i
    if i + 2 < len(toks) and toks[i + 1] == "." and is_ident(toks[i + 2]):
        return toks[i] + "." + toks[i + 2], i + 3
    return toks[i], i + 1


def reject(stmt: str):
    toks = tokens(stmt)
    low = [t.lower() for t in toks]
    if "$$" in toks:
        return "dollar"
    if "*/" in re.sub(r"'[^']*'", "''", stmt):
        return "comment"
    for i, t in enumerate(low):
        if t in ("from", "join", "into", "update", "table") and i + 1 < len(toks) and toks[i + 1].startswith('"'):
            return "quoted"
        if t == "from":
            name, j = name_at(toks, i + 1)
            if name is not None:
                if j < len(toks) and low[j] == "as":
                    j += 1
                if j < len(toks) and is_ident(toks[j]) and low[j] not in KEYWORDS and toks[j] != ",":
                    j += 1
                if j < len(toks) and toks[j] == "," and name_at(toks, j + 1)[0] is not None:
                    return "comma"
        if t in ("extract", "substring", "trim") and i + 1 < len(toks) and toks[i + 1] == "(":
            j = i + 2
            while j < len(toks) and toks[j] not in ("(", ")"):
                if low[j] == "from":
                    name, _ = name_at(toks, j + 1)
                    if name is not None and "." in name:
                        return "function"
                j += 1
        if t == "is":
            j = i + 1 + (1 if i + 1 < len(low) and low[i + 1] == "not" else 0)
            if low[j:j + 2] == ["distinct", "from"]:
                name, _ = name_at(toks, j + 2)
                if name is not None and "." in name:
                    return "distinct"
    return None


def sources_targets(stmt: str):
    toks = tokens(stmt)
    low = [t.lower() for t in toks]
    src, dst = set(), set()
    for i, t in enumerate(low):
        if t in ("from", "join") and not (t == "from" and i > 0 and low[i - 1] == "delete"):
            name, _ = name_at(toks, i + 1)
            if name is not None and "." in name:
                src.add(name)
        if t == "insert" and low[i + 1:i + 2] == ["into"]:
            name, _ = name_at(toks, i + 2)
            if name:
                dst.add(name)
        if t == "update" and i + 1 < len(low) and low[i + 1] not in ("set", "of", "nowait", "skip"):
            name, _ = name_at(toks, i + 1)
            if name:
                dst.add(name)
        if t == "create" and low[i + 1:i + 2] == ["table"]:
            j = i + 2
            if low[j:j + 3] == ["if", "not", "exists"]:
                j += 3
            name, _ = name_at(toks, j)
            if name:
                dst.add(name)
    return src, dst


def test_edges_and_rejects_match_token_rules(spark, sf_small):
    log = read_table(spark, sf_small, "exec_log")
    want_edges, want_rejects = set(), set()
    for r in log.dropDuplicates(["id"]).collect():
        if r.sql_code is None:
            continue
        stmts = py_statements(r.sql_code)
        for k, st in enumerate(stmts, start=1):
            if reject(st):
                want_rejects.add((r.id, k))
                continue
            src, dst = sources_targets(st)
            want_edges |= {(r.id, k, s, d) for s in src for d in dst}
    got_edges = {(r.log_id, r.statement_no, r.source_table, r.target_table)
                 for r in querylog.log_lineage_edges(log).collect()}
    got_rejects = {(r.log_id, r.statement_no) for r in querylog.log_lineage_rejects(log).collect()
                   if r.statement_no is not None}
    assert got_rejects == want_rejects
    assert got_edges == want_edges


VERBS = {"insert", "update", "delete", "merge", "truncate", "create", "drop", "alter", "select"}


def verb_target(stmt: str):
    """Leading verb (after a WITH list) and the first table it acts on, read token by token."""
    toks = TOKEN.findall(stmt)
    low = [t.lower() for t in toks]
    i = 0
    if low[:1] == ["with"]:
        i = 1
        if low[i:i + 1] == ["recursive"]:
            i += 1
        while True:
            i += 1                                  # cte name
            if i < len(toks) and toks[i] == "(":    # column list
                while toks[i] != ")":
                    i += 1
                i += 1
            if low[i:i + 1] != ["as"]:
                return None, None
            i += 1
            if low[i:i + 1] == ["not"]:
                i += 1
            if low[i:i + 1] == ["materialized"]:
                i += 1
            depth = 0
            while i < len(toks):
                depth += toks[i] == "("
                depth -= toks[i] == ")"
                i += 1
                if depth == 0:
                    break
            if i < len(toks) and toks[i] == ",":
                continue
            break
    if low[:1] == ["do"] and "begin" in low:            # an anonymous code block: its first statement
        i = low.index("begin") + 1
    if i >= len(toks) or low[i] not in VERBS or not re.match(r"[A-Za-z]+$", toks[i]):
        return None, None
    verb, v = toks[i], low[i]
    rest, rlow = toks[i + 1:], low[i + 1:]

    def after(word, skip=()):
        for j, t in enumerate(rlow):
            if t == word:
                k = j + 1
                for s in skip:
                    if rlow[k:k + len(s)] == list(s):
                        k += len(s)
                return name_at(rest, k)[0]
        return None

    if v in ("insert", "merge", "select"):
        target = after("into")
    elif v == "truncate":
        k = 1 if rlow[:1] == ["table"] else 0
        k += 1 if rlow[k:k + 1] == ["only"] else 0
        target = name_at(rest, k)[0]
    elif v in ("create", "drop", "alter"):
        target = after("table", skip=(("if", "not", "exists"), ("if", "exists")))
    elif v == "delete":
        target = name_at(rest, 1)[0] if rlow[:1] == ["from"] else None
    else:
        target = name_at(rest, 1 if rlow[:1] == ["only"] else 0)[0]
    return verb, target


def test_targets_match_token_rules(spark, sf_small):
    log = read_table(spark, sf_small, "exec_log")
    want = {}
    for r in log.dropDuplicates(["id"]).collect():
        if r.sql_code is None:
            continue
        for k, st in enumerate(py_statements(r.sql_code), start=1):
            verb, target = verb_target(st)
            schema = target.split(".")[0] if target and "." in target else None
            table = target.split(".")[-1] if target else None
            want[(r.id, k)] = (verb, schema, table)
    got = {(r.log_id, r.statement_no): (r.verb, r.schema, r.table)
           for r in querylog.log_statement_targets(log).collect()}
    assert got == want
