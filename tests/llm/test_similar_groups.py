"""Groups of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dataloom.llm import overlap_join, shingles
from dataloom.operators.graph import connected_components

SCHEMA = "doc_id long, text string, node string, root int"


def word_shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def all_pairs(rows: list[tuple]) -> list[tuple]:
    sets = [word_shingles(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None]
    return sorted(((r[0], len(s), min(ids(g), default=None)) for r, s, g in zip(rows, sets, group)), key=str)


def edited(words: list[str], rng: random.Random, share: float) -> str:
    return " ".join(rng.choice("uvwxyz") * 3 if rng.random() < share else w for w in words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: chains of ever more edited copies, a shared passage, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = []
    for size in (6, 20, 80, 300):
        words = [word() for _ in range(size)]
        for _ in range(12):
            texts.append(" ".join(words))
            words = edited(words, rng, 0.02).split()
    texts += [" ".join([*(word() for _ in range(40)), *passage]) for _ in range(30)]
    texts += [None, "", " \t\n", "one", "One", "two words", "a b c d", "A  b\nc\td", texts[0], texts[0], "x" * 50_000]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[3], rows[3], (rows[4][0], "another text with the same id as an earlier row", "clash", 7),
            (None, texts[20], "clash", 7), (None, "a row of its own without any id at all", "clash", 7)]


@pytest.mark.parametrize("block", [1000, 5])
def test_groups_equal_those_of_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(overlap_join, "BLOCK_NODES", block)
    got = [tuple(r) for r in overlap_join.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == all_pairs(rows)


def test_one_row_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = overlap_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    kept = [tuple(r) for r in kept.collect()]
    words = [r for r in kept if word_shingles(r[1])]
    assert len(all_pairs(words)) == len({g for *_, g in all_pairs(words)}) or None in {r[0] for r in words}
    assert {g for _, n, g in all_pairs(rows) if n} <= {r[0] for r in words}
    assert sum(not word_shingles(r[1]) for r in kept) == sum(not word_shingles(r[1]) for r in rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert overlap_join.similar_groups(empty).count() == 0
    assert overlap_join.keep_one_of_each_group(empty).count() == 0


@pytest.mark.parametrize("long_list", [256, 5])
def test_search_finds_all_similar_sets(monkeypatch, long_list):
    monkeypatch.setattr(overlap_join, "LONG_LIST", long_list)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 200).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(200) < p, rng.integers(0, 1 << 60, 200).astype(np.uint64), base))
            for p in np.linspace(0, 0.4, 40)]
    index = overlap_join.InvertedLists(sets)
    for s in sets:
        want = [i for i, t in enumerate(sets)
                if 100 * len(np.intersect1d(s, t)) >= 75 * len(np.union1d(s, t))]
        assert sorted(index.search(s)) == want
        profiles = [np.frombuffer(overlap_join.profile(x), "<u2") for x in sets]
        possible = overlap_join.plausible(profiles)
        assert all(possible[i] for i in want if len(want) > 1)


def test_words_don_t_depend_on_how_texts_are_cut(monkeypatch):
    texts = ["one two  three", None, "", "ünï cödé wörds", "x" * 300, "a b " * 200, "last"]
    want, bounds = shingles.hash_words(pa.array(texts))
    assert np.diff(bounds).tolist() == [3, 0, 0, 3, 1, 400, 1]
    for size in (1, 7, 64):
        monkeypatch.setattr(shingles, "PIECE_BYTES", size)
        got, cut = shingles.hash_words(pa.array(texts))
        assert (got == want).all() and (cut == bounds).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    random.Random(2).shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(9)).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}}
