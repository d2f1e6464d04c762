"""Query-log mining and job-flow graphs on a five-run log."""

from __future__ import annotations

import json
from datetime import datetime

from dataloom.plans import flow, querylog

LOG_SCHEMA = ("id bigint, job string, work_id string, step string, work_table string, tab_counts bigint, "
              "begin_time timestamp, end_time timestamp, seconds double, sql_code string, sql_status string, "
              "sql_log string, remark string")
OK, FAIL = "成功", "失败"


def five_runs(spark):
    def run(i, work, step, hour, status, sql):
        begin = datetime(2024, 3, 1, hour) if hour is not None else None
        return (i, "job", work, step, "dw.t", 1, begin, begin, float(i), sql, status, None, None)
    rows = [
        run(1, "w1", "2、load", 1, OK, "truncate table dw.old"),
        run(2, "w1", "2、load", 2, OK, "truncate table dw.t; insert into dw.t select a.k from ods.a a "
                                      "join ods.b b on a.k = b.k"),
        run(3, "w2", "publish", 3, OK, "/* x; */ insert into dm.r select 'a;b' from dw.t join tmp using (k)"),
        run(4, "w2", "publish", 4, FAIL, "select 'open"),
        run(5, "w3", "10、check", None, OK, None),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_statements_split_outside_quotes_and_comments(spark):
    st = {(r.log_id, r.statement_no): r.statement for r in querylog.log_statements(five_runs(spark)).collect()}
    assert st == {
        (1, 1): "truncate table dw.old",
        (2, 1): "truncate table dw.t",
        (2, 2): "insert into dw.t select a.k from ods.a a join ods.b b on a.k = b.k",
        (3, 1): "insert into dm.r select 'a;b' from dw.t join tmp using (k)",
    }


def test_lineage_edges_and_rejects(spark):
    log = five_runs(spark)
    edges = {(r.source_table, r.target_table) for r in querylog.log_lineage_edges(log).collect()}
    assert edges == {("ods.a", "dw.t"), ("ods.b", "dw.t"), ("dw.t", "dm.r")}
    rejects = [(r.log_id, r.statement_no) for r in querylog.log_lineage_rejects(log).collect()]
    assert rejects == [(4, None)]


def test_targets_and_titles(spark):
    t = {(r.log_id, r.statement_no): (r.verb, r.schema, r.table, r.title)
         for r in querylog.log_statement_targets(five_runs(spark)).collect()}
    assert t[(2, 2)] == ("insert", "dw", "t", "2. insert dw.\nt")
    assert t[(1, 1)] == ("truncate", "dw", "old", "1. truncate dw.\nold")


def test_flow_graph(spark):
    log = five_runs(spark)
    nodes = flow.job_flow_nodes(log).collect()
    keys = [n.node_key for n in nodes]
    assert len(keys) == len(set(keys)) == 10
    stages = sorted(n.text for n in nodes if n.kind == "stage")
    assert stages == ["10、check", "2、load", "w2 publish"]
    edges = [(e.from_key, e.to_key) for e in flow.job_flow_edges(log).collect()]
    assert sorted(edges) == sorted([("start", "stage:10、check"), ("stage:10、check", "stage:2、load"),
                                    ("stage:2、load", "stage:publish"), ("stage:publish", "end")])
    assert {k for e in edges for k in e} <= set(keys)
    doc = json.loads(flow.job_flow_documents(flow.job_flow_nodes(log), flow.job_flow_edges(log)).collect()[0].document)
    assert doc["class"] == "GraphLinksModel"
    assert len(doc["nodeDataArray"]) == 10 and len(doc["linkDataArray"]) == 4


def test_rejected_statement_shapes(spark):
    rows = [(i, "j", "w", "s", "t", 1, datetime(2024, 3, 1), None, 1.0, sql, OK, None, None)
            for i, sql in enumerate([
                "insert into a.t select 1 from x.y, x.z",
                "insert into a.t select extract(year from x.y) from b.c",
                "insert into \"a\".\"t\" select 1 from b.c",
                "do $$ begin perform 1 from b.c",
                "insert into a.t select 1 from b.c */",
                "insert into a.t select 1 from (select 1) p, (select 2) q",
                "delete from a.t where k in (select k from b.c)",
            ])]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    rejected = {r.log_id: r.error for r in querylog.log_lineage_rejects(log).collect()}
    assert set(rejected) == {0, 1, 2, 3, 4}
    edges = {(r.log_id, r.source_table, r.target_table) for r in querylog.log_lineage_edges(log).collect()}
    assert edges == set()
    tables = {(r.log_id, r.table_name, r.is_read, r.is_written) for r in querylog.log_script_tables(log).collect()}
    assert (6, "b.c", True, False) in tables


def _closure_brute(edges):
    nodes = {n for e in edges for n in e}
    out = {}
    for s in nodes:
        frontier, seen, hops = {s}, {}, 0
        while frontier:
            hops += 1
            nxt = {d for (a, d) in edges if a in frontier}
            for d in nxt:
                seen.setdefault(d, hops)
            frontier = {d for d in nxt if seen[d] == hops}
        out.update({(s, d): h for d, h in seen.items()})
    return out


def py_strip_comments(sql: str):
    """Scan once: quoted text is kept, '--' runs to the line end, '/*' to the next '*/'.
    Returns None when a quote has no closing partner."""
    out, i, n = [], 0, len(sql)
    while i < n:
        c = sql[i]
        if c in "'\"":
            j = sql.find(c, i + 1)
            if j < 0:
                return None
            out.append(sql[i:j + 1])
            i = j + 1
        elif sql.startswith("--", i):
            j = sql.find("\n", i)
            i = n if j < 0 else j
        elif sql.startswith("/*", i) and sql.find("*/", i + 2) >= 0:
            i = sql.find("*/", i + 2) + 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def py_statements(sql: str):
    text = py_strip_comments(sql)
    if text is None:
        return []
    pieces, cur, i = [], [], 0
    while i < len(text):
        c = text[i]
        if c in "'\"":
            j = text.find(c, i + 1)
            cur.append(text[i:j + 1])
            i = j + 1
        elif c == ";":
            pieces.append("".join(cur))
            cur = []
            i += 1
        else:
            cur.append(c)
            i += 1
    pieces.append("".join(cur))
    return [p.strip() for p in pieces if p.strip()]


def test_statements_match_a_plain_scanner(spark, sf_small):
    from dataloom.sources.tables import read_table

    log = read_table(spark, sf_small, "exec_log")
    want = {}
    for r in log.dropDuplicates(["id"]).collect():
        if r.sql_code is not None:
            for k, st in enumerate(py_statements(r.sql_code), start=1):
                want[(r.id, k)] = st
    got = {(r.log_id, r.statement_no): r.statement for r in querylog.log_statements(log).collect()}
    assert got == want
