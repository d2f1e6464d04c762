"""Permit linkage on hand-built sources and registry rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from dataloom.plans import linkage

PERMIT_SCHEMA = ("licence string, prj_name string, sub_prj_name string, address string, planning_permit string, "
                 "date_of_issue date, contract_price decimal(18,2), prj_code_auto string, sub_prj_code_auto string, "
                 "prj_code_force string, sub_prj_code_force string, scale_desc string, extra map<string,string>")
SOURCE_SCHEMA = ("source_no int, licence string, code string, prj_code string, sub_prj_code string, "
                 "sub_prj_name string, address string")
REGISTRY_SCHEMA = ("prj_code string, prj_name string, sub_prj_code string, sub_prj_name string, address string, "
                   "planning_permit string")

C34 = "1" * 24 + "A" * 10          # a 34-character sub-project code
FS34 = "2" * 22 + "FS" + "B" * 10  # a code containing FS


def permit(spark, licence, prj_name=None, sub=None, address=None, permit_no=None):
    return spark.createDataFrame([(licence, prj_name, sub, address, permit_no, None, None, None, None, None, None,
                                   None, None)], PERMIT_SCHEMA)


def sources(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def fill(spark, rows, lic="L1"):
    out = linkage.fill_by_priority(permit(spark, lic), sources(spark, rows), with_rule=True).collect()[0]
    return out.prj_code_auto, out.sub_prj_code_auto, out.auto_rule


def test_unique_code_without_and_with_fs(spark):
    assert fill(spark, [(1, "L1", C34, None, None, None, None)]) == (C34[:24], C34, 1)
    assert fill(spark, [(1, "L1", FS34, None, None, None, None)]) == (FS34[:30], FS34, 2)


def test_code_repeated_in_source_one_falls_to_step_five(spark):
    rows = [(1, "L1", C34, None, None, None, None), (1, "L9", C34, None, None, None, None),
            (3, "L1", None, "P5", "S5", None, None)]
    assert fill(spark, rows) == ("P5", "S5", 5)


def test_step_nine_overrides(spark):
    rows = [(1, "L1", C34, None, None, None, None), (9, "L1", None, "P9", "S9", None, None)]
    assert fill(spark, rows) == ("P9", "S9", 9)


def test_pair_with_null_sub_code_stays_open(spark):
    rows = [(3, "L1", None, "P5", None, None, None), (4, "L1", None, "P6", "S6", None, None)]
    assert fill(spark, rows) == ("P6", "S6", 6)


def test_conflict_fails_only_where_the_step_applies(spark):
    two = [(3, "L1", None, "P5", "S5", None, None), (3, "L1", None, "P5b", "S5b", None, None)]
    with pytest.raises((PySparkException, Py4JJavaError), match="licence L1"):
        fill(spark, two)
    with pytest.raises((PySparkException, Py4JJavaError), match="licence L1"):  # whatever columns are read
        linkage.fill_by_priority(permit(spark, "L1"), sources(spark, two)).count()
    filled_first = [(1, "L1", C34, None, None, None, None)] + two
    assert fill(spark, filled_first) == (C34[:24], C34, 1)


def registry(spark, rows):
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def test_name_rules(spark):
    reg = registry(spark, [
        ("X2", "东区学校", "X2-1", "东区（一期）", "路1号", None),
        ("X1", "东区学校", "X1-1", "东区一期", "路2号", None),
        ("Y1", "西区", "Y1-1", "西区二期", "路3号", None),
    ])
    permits = permit(spark, "L1", "东区学校", "东区一期", "某地", None).unionByName(
        permit(spark, "L2", "西区", None, "别处", None))
    out = {r.licence: (r.prj_code_force, r.prj_rule) for r in linkage.match_by_name(permits, reg).collect()}
    assert out["L1"] == ("X1", 12)
    assert out["L2"] == (None, None)


def test_normalised_sub_project_name_matches_at_rule_16(spark):
    reg = registry(spark, [("P", "工程", "S1", "东区一期", None, None), ("P", "工程", "S2", "西区二期", None, None)])
    rows = spark.createDataFrame([("L1", None, "东区（一期）", None, None, None, None, "P", None, None, None, None, None)],
                                 PERMIT_SCHEMA)
    out = linkage.match_by_name(rows, reg).collect()[0]
    assert (out.sub_prj_code_force, out.sub_rule) == ("S1", 16)


def test_empty_normalised_name_matches_nothing(spark):
    reg = registry(spark, [("P", "工程", "S1", "（）", None, None)])
    rows = spark.createDataFrame([("L1", None, "--", None, None, None, None, "P", None, None, None, None, None)],
                                 PERMIT_SCHEMA)
    out = linkage.match_by_name(rows, reg).collect()[0]
    assert out.sub_prj_code_force is None


def test_link_records_appends_manual_rows(spark):
    p = permit(spark, "L1", "甲项目名称", None, None, None)
    src = sources(spark, [(10, "L1", C34, None, None, "手工", "地址"), (10, "L7", FS34, None, None, "手工2", None)])
    reg = registry(spark, [("R", "乙", "RS", "丙", None, None)])
    out = linkage.link_records(p, src, reg).collect()
    manual = sorted((r.licence, r.prj_code_auto, r.auto_rule) for r in out if r.auto_rule == 10)
    assert manual == [("L1", C34[:24], 10), ("L7", FS34[:24], 10)]
    assert len(out) == 3


def test_conflicts_report_lists_the_blocking_step(spark):
    src = sources(spark, [(3, "L1", None, "P5", "S5", None, None), (3, "L1", None, "P5b", "S5b", None, None),
                          (3, "L2", None, "P", "S", None, None)])
    p = permit(spark, "L1").unionByName(permit(spark, "L1")).unionByName(permit(spark, "L2"))
    rows = sorted(map(tuple, linkage.permit_code_conflicts(p, src).collect()))
    assert rows == [("L1", 5, "P5", "S5", 2), ("L1", 5, "P5b", "S5b", 2)]
