"""Names in texts and similar names against plain searches over all pairs."""

from __future__ import annotations

import random
import re

import pytest

from dataloom.plans import linkage
from dataloom.sources.tables import read_table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("ab中心小区") for _ in range(rng.randint(1, 14))) for _ in range(60)]

    def changed(name):
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(name) + 1)
            name = name[:i] + rng.choice(["", "x", "中"]) + name[i + rng.randint(0, 1):]
        return name or "x"

    left, right = sorted(set(base)), sorted({changed(n) for n in base for _ in range(4)} | {"a" * 500, "a" * 450})
    df = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    got = {tuple(r) for r in linkage.similar_names(df([*left, "a" * 400]), df(right)).collect()}
    want = {(a, b, distance(a, b)) for a in [*left, "a" * 400] for b in right if abs(len(a) - len(b)) * 5 <= max(len(a), len(b))}
    assert got == {x for x in want if 5 * x[2] <= max(len(x[0]), len(x[1]))}


def test_similar_name_links_equal_all_pairs(spark, sf_small):
    registry = read_table(spark, sf_small, "registry")
    plain = lambda s: re.sub(r"[^\w]", "", s or "")
    links = linkage.run_link_records(spark, sf_small)
    opened, want = {}, {}
    for r in links.where("sub_prj_code_auto is null and sub_prj_code_force is null").collect():
        opened.setdefault((r.licence, r.sub_prj_name), set()).add(r.address)
    rows = registry.collect()
    for (licence, name), addresses in opened.items():
        for r in rows:
            a, b = plain(name), plain(r.sub_prj_name)
            if a and b and 5 * (d := distance(a, b)) <= max(len(a), len(b)):
                old = want.get((licence, name, r.sub_prj_code), (99, False))
                want[licence, name, r.sub_prj_code] = (min(old[0], d), old[1] or r.address is not None and r.address in addresses)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in linkage.similar_name_links(links, registry).collect()}
    assert got == want
