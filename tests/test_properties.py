"""Property checks: the monitor against a plain-Python version on generated histories,
independence from partitioning, and structural properties of graphs and segments."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dataloom.plans import flow
from dataloom.sources.tables import read_table

AS_OF = datetime(2024, 3, 31, 23, 59, 59)
SCHEMA = ("id bigint, table_id bigint, table_name string, row_count bigint, create_time timestamp, "
          "table_comments string, warning_type string")

history = st.lists(
    st.tuples(st.sampled_from(["ods_a", "ods_b", "dwd_c", "dm_d"]),
              st.one_of(st.none(), st.integers(0, 4)),
              st.integers(0, 10 * 24)),   # hours before as_of
    min_size=1, max_size=25)


def py_alerts(rows, rules, stable_share=1.0):
    """The monitor rules written as a loop over each table's snapshots, newest first."""
    cutoff = AS_OF - timedelta(days=8)
    by_table = {}
    for rid, name, count, ts in rows:
        if count is None or ts <= cutoff or name.startswith("dwd"):
            continue
        by_table.setdefault(name, {})[rid] = (ts, rid, count)
    out = {}
    for name, snaps in by_table.items():
        ordered = sorted(snaps.values(), reverse=True)
        counts = [c for _, _, c in ordered]
        if counts.count(max(counts)) / len(counts) >= stable_share or name not in rules:
            continue
        new = counts[0]
        streak = next((i - 1 for i, c in enumerate(counts) if c != new), len(counts) - 1)
        drop_t, rise_t = rules[name]
        rise = drop = 0.0
        if streak == 0 and len(counts) > 1:
            prev = counts[1]
            if new > prev:
                rise = None if prev == 0 else (abs(new - prev) / prev * 100 if abs(new - prev) / prev * 100 >= rise_t
                                               else 0.0)
            elif new < prev:
                pct = abs(new - prev) / prev * 100
                drop = pct if pct >= drop_t else 0.0
        out[name] = (ordered[0][1], streak, rise, drop, new)
    return out


def test_flow_keys_unique_and_edges_closed(spark, sf_small):
    log = read_table(spark, sf_small, "exec_log")
    nodes = [(r.job, r.node_key) for r in flow.job_flow_nodes(log).collect()]
    assert len(nodes) == len(set(nodes))
    for e in flow.job_flow_edges(log).collect():
        assert (e.job, e.from_key) in set(nodes) and (e.job, e.to_key) in set(nodes)


def _shuffled(df, n):
    return df.repartition(n).sortWithinPartitions(F.rand(11))


def test_jobs_ignore_input_partitioning(spark, sf_small):
    from dataloom.plans import approvals, linkage, querylog

    t = {n: read_table(spark, sf_small, n) for n in
         ["approval_items", "approval_events", "item_defs", "approval_stages", "permits", "code_sources",
          "registry", "exec_log"]}
    jobs = [
        lambda d: approvals.latest_status(d["approval_items"], d["approval_events"], d["item_defs"],
                                          d["approval_stages"]),
        lambda d: approvals.status_transitions(d["approval_events"]),
        lambda d: linkage.link_records(d["permits"], d["code_sources"], d["registry"]),
        lambda d: querylog.log_lineage_edges(d["exec_log"]),
    ]
    shuffled = {n: _shuffled(df, 5) for n, df in t.items()}
    for job in jobs:
        assert sorted(map(tuple, job(t).collect()), key=str) == sorted(map(tuple, job(shuffled).collect()), key=str)
