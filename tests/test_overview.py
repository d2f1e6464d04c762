"""Projects and warehouse tables, compared with plain loops over the same parts."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from dataloom.plans import  overview, querylog
from dataloom.sources.tables import read_table


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, sf_odd):
    return sf_small if request.param == "small" else sf_odd


def test_tables_equal_a_loop_over_snapshots_rules_and_scripts(spark, folder):
    snapshots, rules, log = (read_table(spark, folder, n) for n in ("row_snapshots", "check_rules", "exec_log"))
    sizes, uses = {}, defaultdict(set)
    for r in sorted(snapshots.collect(), key=lambda r: (r.create_time, r.id)):
        sizes.setdefault(r.table_name, (None, None))
        if r.row_count is not None:
            sizes[r.table_name] = (r.row_count, r.create_time)
    ruled = {r.table_name for r in rules.collect()}
    times = {r.id: r.begin_time for r in log.select("id", "begin_time").collect()}
    for r in querylog.log_script_tables(log).collect():
        name = r.table_name.split(".")[-1]
        uses[name] |= {(how, r.job, times[r.log_id]) for how, used in (("w", r.is_written), ("r", r.is_read)) if used}
    want = {}
    for name in {*sizes, *ruled, *uses}:
        jobs = [len({job for how, job, _ in uses[name] if how == h}) for h in "wr"]
        last = [max((t for how, _, t in uses[name] if how == h and t is not None), default=None) for h in "wr"]
        want[name] = (*sizes.get(name, (None, None)), name in ruled, *jobs, *last)
    got = overview.run_table_catalog(spark, folder).collect()
    assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want
