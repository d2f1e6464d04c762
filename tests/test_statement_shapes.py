"""Statement shapes that patterns misread easily: each is mined rightly or rejected with a reason."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dataloom.functions import sqltext
from dataloom.plans import querylog


def nested(depth: int) -> str:
    return "(" * depth + "select 1" + ")" * depth


TARGETS = {
    f"with a as {nested(20)} insert into ods.t (x) select * from a": ("insert", "ods", "t"),
    "with a as (select ':(' x), b(y) as (select 2) delete from ods.t": ("delete", "ods", "t"),
    "with recursive a as materialized (select 'insert into no.no') UPDATE t set x = 1": ("UPDATE", None, "t"),
    "do $$ begin insert into ods.t select 1": ("insert", "ods", "t"),
    "do $body$ declare n int := 1": (None, None, None),
    "insert into db.ods.t select 1": ("insert", "db.ods", "t"),
    "grant select on ods.t to me": (None, None, None),
}


def test_verbs_and_targets(spark):
    rows = spark.createDataFrame([(i, 1, s) for i, s in enumerate(TARGETS)], "log_id long, statement_no int, statement string")
    got = {r.statement: (r.verb, r.schema, r.table) for r in querylog.statement_targets(rows).collect()}
    assert got == TARGETS


REASONS = {
    "insert into t select substring(coalesce(x, '') from q.pos) from ods.a": "function",
    "insert into t select extract(day from (a.b)) from ods.a": None,
    "insert into t select extract(day from x) from ods.a": None,
    "insert into t select 1 from (select 2) q, ods.b": "comma",
    "insert into t select 1 from ods.a join ods.b on true, ods.c": "comma",
    "insert into t select 1 from ods.a x, ods.b y": "comma",
    "insert into t select (select 1 from ods.a where x in (1, 2)), y from ods.b order by y, z": None,
    "insert into t select 1 from (select 2) q, (select 3) r": None,
    "insert into t select a is distinct from b, c from ods.a": None,
    "insert into t select a is distinct from b.c from ods.a": "DISTINCT",
    "update t set a = 1, b = 2 from ods.a where x = 'from a, b'": None,
    "insert into t select 1 from db.ods.a": "three parts",
    'insert into t select 1 from "a"': "quoted",
    'insert into t select 1 from only "a"': "quoted",
    "insert into t select 1 from ods.a join ods.b on array[a.x, b.y] = c": None,
    "insert into t select x[1] from ods.a, ods.b": "comma",
}


@pytest.mark.parametrize("statement", REASONS)
def test_reject_reasons(spark, statement):
    reason = spark.range(1).select(sqltext.reject_reason(F.lit(statement))).first()[0]
    assert reason is None if REASONS[statement] is None else re.search(REASONS[statement], reason or "")


def test_only_before_a_name(spark):
    text = F.lit("update only ods.t set x = 1 from only ods.a join ods.only on true")
    assert spark.range(1).select(sqltext.lineage_sources(text), sqltext.lineage_targets(text)).first()[:] == (
        ["ods.a", "ods.only"], ["ods.t"])


def test_update_rules_of_keys_are_no_targets(spark):
    text = "create table ods.t (x int references ods.u on delete cascade on update cascade)"
    assert spark.range(1).select(sqltext.lineage_targets(F.lit(text))).first()[0] == ["ods.t"]
