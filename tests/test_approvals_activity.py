"""Latest status and activity report on hand-built cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from dataloom.plans import activity, approvals
from dataloom.sources.tables import read_table


def test_latest_status_cases(spark):
    items = spark.createDataFrame(
        [(i, "P1", "proc", "1", f"item{i}", "1", None) for i in "ABC"] + [("D", "P1", "proc", "1", "missing", "1", None)],
        "instance string, project string, process string, process_version string, item string, "
        "item_version string, department string")
    events = spark.createDataFrame([
        ("e1", "A", "s", "one", "o", "h", datetime(2024, 1, 1), None),
        ("e2", "A", "s", "two", "o", "h", datetime(2024, 1, 2), None),
        ("e3", "C", "s", "one", "o", "h", datetime(2024, 1, 1), None),
        ("e4", "C", "s", "late", "o", "h", None, None),
        ("e5", "D", "s", "one", "o", "h", datetime(2024, 1, 1), None),
        ("e6", "Z", "s", "orphan", "o", "h", datetime(2024, 1, 1), None)],
        "event_id string, instance string, status string, status_name string, office string, handler string, "
        "handled_at timestamp, comment string")
    defs = spark.createDataFrame([("proc", "1", f"item{i}", "1", 1, f"name{i}", "std", "n") for i in "ABC"],
                                 "process string, process_version string, item string, item_version string, "
                                 "stage_no int, item_name string, standard_item string, milestone_flag string")
    stages = spark.createDataFrame([("proc", "1", 1, "stage one", "s1", "m")],
                                   "process string, process_version string, stage_no int, stage_name string, "
                                   "standard_stage string, milestone_type string")
    out = {r.instance: r.event_id for r in approvals.latest_status(items, events, defs, stages).collect()}
    assert out == {"A": "e2", "B": None, "C": "e4"}
    orphans = [r.event_id for r in approvals.orphan_events(events, items).collect()]
    assert orphans == ["e6"]
    assert [r.instance for r in approvals.undefined_items(items, defs).collect()] == ["D"]


def _activity_inputs(spark):
    memberships = spark.createDataFrame(
        [(1, False, 10, 100, False), (2, False, 10, 100, False), (3, True, 10, 100, False)],
        "person_id bigint, person_deleted boolean, company bigint, project bigint, project_deleted boolean")
    people = spark.createDataFrame([(1, False), (2, False), (3, True)], "person_id bigint, person_deleted boolean")
    exams = spark.createDataFrame([(1, False), (3, False)], "person_id bigint, exam_deleted boolean")
    training = spark.createDataFrame([(1,), (2,), (3,)], "person_id bigint")
    return memberships, people, exams, training


def test_activity_report_case(spark):
    out = activity.activity_report(*_activity_inputs(spark), as_of=date(2024, 1, 30))
    rows = out.collect()
    assert len(rows) == 21
    assert {r.stat_date for r in rows} == {date(2024, 1, 30 - i) for i in range(7)}
    for r in rows:
        assert r.active_users == 3
        assert r.imported_users == (2 if r.grain == "overall" else 3)
    assert len({r.row_id for r in rows}) == 21


def test_activity_report_approx_equals_exact_on_small_groups(spark):
    exact = activity.activity_report(*_activity_inputs(spark)).drop("row_id")
    approx = activity.activity_report_approx(*_activity_inputs(spark)).drop("row_id")
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, approx.collect()))


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_handler_sessions_equal_a_sorted_pass(spark, request, folder):
    events = read_table(spark, request.getfixturevalue(folder), "approval_events")
    want, last = {}, {}
    rows = {(r.handler, r.handled_at, r.event_id, r.instance) for r in events.collect() if r.handled_at}
    for handler, at, _, instance in sorted(rows):
        start, end, n, instances = last.get(handler, (at, at - timedelta(days=1), 0, set()))
        if at - end > timedelta(hours=8):
            start, n, instances = at, 0, set()
        last[handler] = want[handler, start] = (start, at, n + 1, instances | {instance})
    got = {(r.handler, r.session_start): (r.session_start, r.session_end, r.events, r.instances)
           for r in approvals.handler_sessions(events).collect()}
    assert got == {key: (*value[:3], len(value[3])) for key, value in want.items()}
