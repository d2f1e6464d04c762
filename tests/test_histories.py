"""Histories and reconciliations against plain Python readings of the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

from dataloom.functions.text import strip_nonword
from dataloom.plans import approvals, linkage
from dataloom.sources.tables import read_table


def test_status_history_loaded_by_day_or_at_once(spark, sf_small, tmp_path):
    items, events = read_table(spark, sf_small, "approval_items"), read_table(spark, sf_small, "approval_events")
    projects = {r.instance: r.project for r in items.collect()}
    own = defaultdict(list)
    for e in {e.event_id: e for e in events.where("handled_at is not null").collect()}.values():
        if e.instance in projects:
            own[e.instance].append(e)
    want = []
    for instance, found in own.items():
        found.sort(key=lambda e: (e.handled_at, e.event_id))
        starts = [e for i, e in enumerate(found) if i == 0 or e.status != found[i - 1].status]
        want += [(instance, n, projects[instance], e.status, e.status_name, e.handled_at, after.handled_at if after else None)
                 for n, (e, after) in enumerate(zip(starts, [*starts[1:], None]), 1)]
    first, last = date(2024, 2, 1), date(2024, 4, 30)
    rows = lambda df: sorted((tuple(r)[:7] for r in df.collect()), key=str)
    assert rows(approvals.status_history(events, items, first, last)) == sorted(want, key=str)
    root = str(tmp_path / "history")
    cuts = [first, date(2024, 3, 10), date(2024, 3, 11), date(2024, 3, 20)]
    for a, b in [*zip(cuts, cuts[1:]), (cuts[1], cuts[2]), (cuts[3], last + timedelta(days=1))]:
        history = approvals.load_status_history(events, items, root, a, b - timedelta(days=1))
    assert rows(history) == sorted(want, key=str)
    assert history.select("row_id").distinct().count() == len(want)


def test_status_history_without_events(spark, sf_small, tmp_path):
    for table in ("approval_items", "approval_events"):
        read_table(spark, sf_small, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert approvals.run_item_status_history(spark, str(tmp_path)).collect() == []


def test_licence_code_groups(spark, sf_odd):
    sources = read_table(spark, sf_odd, "code_sources")
    group: dict[tuple, set] = {}
    for r in sources.collect():
        for code in (r.code, r.sub_prj_code):
            if r.licence and code:
                a, b = ("licence", r.licence), ("code", code)
                joined = group.get(a, {a}) | group.get(b, {b})
                for x in joined:
                    group[x] = joined
    want = set()
    for (kind, name), members in group.items():
        if kind == "licence":
            licences, codes = ([n for k, n in members if k == x] for x in ("licence", "code"))
            want.add((name, min(licences), len(licences), len(codes), len(licences) > 1 or len(codes) > 1))
    got = [tuple(r) for r in linkage.licence_code_groups(sources).collect()]
    assert len(got) == len(want) and set(got) == want


def test_permit_reconciliation(spark, sf_small):
    permits, registry = read_table(spark, sf_small, "permits"), read_table(spark, sf_small, "registry")
    fields = spark.createDataFrame([("d1", "000000000000001"), ("d2", "000000000000001"), ("d3", None)], "doc_id string, permit_no string")
    sides = []
    for table, value in ((permits, "licence"), (registry, "sub_prj_code")):
        found = defaultdict(lambda: (set(), set()))
        for r in table.select("planning_permit", value, strip_nonword("sub_prj_name")).collect():
            if r[0]:
                found[r[0]][0].add(r[1])
                found[r[0]][1].add(r[2] or None)
        sides.append(found)
    want = {"000000000000001": (0, 0, 2, None)}
    for number in sides[0].keys() | sides[1].keys():
        (a, names), (b, registered) = (side.get(number, (set(), set())) for side in sides)
        want[number] = (len(a), len(b), 0, bool((names & registered) - {None}) if a and b else None)
    got = {r.permit_no: tuple(r)[1:] for r in linkage.permit_reconciliation(permits, registry, fields).collect()}
    assert got == want
