"""Run times against plain loops over all pairs of runs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from dataloom.plans import schedule
from dataloom.sources.tables import SCHEMAS, read_table

START = datetime(2024, 3, 1)
OK = "成功"  # the log's word for a successful run


def log_of(spark, runs):
    """A made-up log of ``(id, work_table, begin minute, end minute, script, status)``."""
    at = lambda minute: None if minute is None else START + timedelta(minutes=minute)
    rows = [(i, "job", "w", "1", table, 1, at(a), at(b), None, sql, status, None, None) for i, table, a, b, sql, status in runs]
    return spark.createDataFrame(rows, SCHEMAS["exec_log"])


def freshness(runs, inputs):
    out = []
    for run in runs.values():
        for table in inputs.get(run.id, ()) if run.begin_time else ():
            loads = [x for x in runs.values() if x.id != run.id and x.work_table == table]
            ended = [x.end_time for x in loads if (x.sql_status or "").strip() == OK and x.end_time and x.end_time <= run.begin_time]
            busy = any(x.begin_time and x.end_time and x.begin_time < run.end_time and x.end_time > run.begin_time
                       for x in loads) if run.end_time else None
            loaded = max(ended, default=None)
            age = None if loaded is None else round((run.begin_time - loaded).total_seconds() / 3600, 6)
            out.append((run.id, table, run.job, run.begin_time, loaded, age, busy))
    return sorted(out, key=str)


def check_freshness(log):
    inputs = {}
    for r in schedule.script_inputs(log).collect():
        inputs.setdefault(r.log_id, set()).add(r.table_name)
    want = freshness({r.id: r for r in log.collect()}, inputs)
    got = [tuple(r) for r in schedule.input_freshness(log, schedule.script_inputs(log)).collect()]
    assert sorted([(*r[:5], None if r[5] is None else round(r[5], 6), r[6]) for r in got], key=str) == want
    return want


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_input_freshness_equals_all_pairs(spark, request, folder):
    assert check_freshness(read_table(spark, request.getfixturevalue(folder), "exec_log"))


def test_input_freshness_leaves_out_the_run_itself(spark):
    read = "insert into ods.a select 1 from ods.a"
    runs = [(1, "ods.a", 0, 5, None, OK), (2, "ods.a", 5, 5, read, OK), (3, "ods.a", 4, 9, read, "x"), (4, "ods.a", 9, None, read, OK),
            (5, "ods.a", None, 8, read, OK), (6, "ods.b", 9, 9, read, OK), (7, "ods.a", 20, 10, read, OK), (8, "ods.a", 12, 30, read, OK)]
    assert len(check_freshness(log_of(spark, runs))) == 6


def test_empty_log(spark):
    log = log_of(spark, [])
    assert schedule.input_freshness(log, schedule.script_inputs(log)).collect() == []
    assert schedule.concurrent_runs(log).collect() == []


@pytest.mark.parametrize("folder", ["sf_small", "made"])
def test_concurrent_runs_equal_a_count_at_each_moment(spark, request, folder):
    if folder == "made":  # runs that end as others begin, one without length, one that ends before it begins
        log = log_of(spark, [(i, "t", a, b, None, OK) for i, (a, b) in enumerate([(0, 5), (5, 9), (5, 9), (7, 7), (9, 3), (2, None), (20, 21)])])
    else:
        log = read_table(spark, request.getfixturevalue(folder), "exec_log")
    runs = {(r.id, r.begin_time, r.end_time) for r in log.collect() if r.begin_time and r.end_time and r.begin_time < r.end_time}
    moments = sorted({t for r in runs for t in r[1:]})
    running = [sum(a <= t < b for _, a, b in runs) for t in moments]
    want = [(t, u, n, n == max(running)) for t, u, n in zip(moments, [*moments[1:], None], running)]
    assert sorted(map(tuple, schedule.concurrent_runs(log).collect())) == want


def slowest(runs, inputs):
    """The best chain of each day and table, loads taken by their begin."""
    runs = sorted((r for r in runs if (r.sql_status or "").strip() == OK and r.begin_time and r.end_time and r.end_time >= r.begin_time),
                  key=lambda r: r.begin_time)
    best, out = {}, {}
    for run in runs:
        day = run.begin_time.date()
        before = [best[a.id] for a in runs if a.id in best and a.begin_time.date() == day and a.end_time < run.begin_time
                  and a.work_table in inputs.get(run.id, ())]
        total, ids = max(before, default=(timedelta(), ()))
        best[run.id] = (total + run.end_time - run.begin_time, (-run.id, *ids))
        out[day, run.work_table] = max(out.get((day, run.work_table), (timedelta(-1),)), best[run.id])
    return {key: ([-i for i in reversed(ids)], total.total_seconds()) for key, (total, ids) in out.items()}


@pytest.mark.parametrize("folder", ["sf_small", "made"])
def test_slowest_chains_equal_a_search_load_by_load(spark, request, folder):
    if folder == "made":  # equal chains, one that waits for no input, loads at midnight
        a, b = "insert into ods.x select 1 from ods.a", "insert into ods.y select 1 from ods.a join ods.x on true"
        log = log_of(spark, [(1, "ods.a", 0, 5, None, OK), (2, "ods.a", 1, 6, None, OK), (3, "ods.x", 7, 8, a, OK), (4, "ods.x", 7, 8, a, OK),
                             (5, "ods.y", 9, 9, b, OK), (6, "ods.y", 8, 9, b, OK), (7, "ods.a", 1430, 1445, None, OK), (8, "ods.x", 1450, 1451, a, OK),
                             (9, "ods.a", 1445, 1446, a, "x"), (10, "ods.a", 1452, 1452, None, OK), (11, "ods.x", 1453, 1460, a, OK)])
    else:
        log = read_table(spark, request.getfixturevalue(folder), "exec_log")
    inputs = {}
    for r in schedule.script_inputs(log).collect():
        inputs.setdefault(r.log_id, set()).add(r.table_name)
    want = slowest({r.id: r for r in log.collect()}.values(), inputs)
    got = {(r.day, r.table_name): (r.load_ids, r.total_seconds) for r in schedule.slowest_load_chain(log, schedule.script_inputs(log)).collect()}
    assert got == want


def test_loads_that_end_no_longer_chain_leave_the_search(spark, monkeypatch):
    stored = []
    keep = schedule.materialize
    monkeypatch.setattr(schedule, "materialize", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    read = lambda table: f"insert into ods.x select 1 from {table}"
    log = log_of(spark, [(1, "ods.a", 0, 1, None, OK), (2, "ods.b", 2, 3, read("ods.a"), OK), (3, "ods.c", 4, 5, read("ods.b"), OK),
                         *[(i, "ods.z", i, i + 1, None, OK) for i in range(10, 40)]])
    got = {r.table_name: r.load_ids for r in schedule.slowest_load_chain(log, schedule.script_inputs(log)).collect()}
    assert got["ods.c"] == [1, 2, 3]
    # all loads, the two reads, then the loads that end chains of two, three and four loads
    assert [df.count() for df in stored] == [33, 2, 2, 1, 0]
