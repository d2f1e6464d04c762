"""Plan shape: filters reach the scan, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import pytest

from dataloom.plans import (activity, linkage, permits,
                            querylog)
from dataloom.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _t(spark, base, *names):
    return [read_table(spark, base, n) for n in names]


def _scans(df, table: str) -> list[str]:
    plan = df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [b for b in map(str.strip, plan.split("\n\n")) if b.startswith("(") and "Scan parquet" in b and table in b]


def test_name_rules_scan_the_registry_once(spark, sf_small):
    permits, registry = _t(spark, sf_small, "permits", "registry")
    assert len(_scans(linkage.match_by_name(permits, registry), "registry")) == 1


def test_statements_are_searched_once_for_written_tables(spark, sf_small):
    assert _plan(querylog.log_lineage_edges(*_t(spark, sf_small, "exec_log"))).count("insert\\s") == 1


def test_activity_report_has_no_python(spark):
    rows = spark.createDataFrame([(1, False, 1, 1, False)],
                                 "person_id bigint, person_deleted boolean, company bigint, project bigint, "
                                 "project_deleted boolean")
    people = spark.createDataFrame([(1, False)], "person_id bigint, person_deleted boolean")
    exams = spark.createDataFrame([(1, False)], "person_id bigint, exam_deleted boolean")
    training = spark.createDataFrame([(1,)], "person_id bigint")
    plan = _plan(activity.activity_report(rows, people, exams, training))
    assert "EvalPython" not in plan
