"""Exact copies against a plain dictionary of texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from dataloom.llm import exact_copies


def expected(rows, largest):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = [i for i in groups[text or ""] if i is not None]
        keep = (max(ids) if largest else min(ids)) if ids else None
        out.append((doc_id, keep, len(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("largest", [False, True])
def test_equals_a_dictionary_with_a_text_in_every_run(spark, largest):
    rng = random.Random(5)
    # made-up texts: one fills a third of the table, white space and case count as differences
    texts = ["the same"] * 300 + [rng.choice(["a", "A", "a ", "é", "é", "", None, "b" * 100_000]) for _ in range(300)]
    texts += [f"only {i}" for i in range(300)]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + [(None, "the same"), (None, "nobody"), (None, "nobody"), (7, texts[7]), (7, texts[7])]
    rows = [(i, t) for i, t in rows]
    got = exact_copies.copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(40), largest).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows, largest)
    kept = [r for r in got if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})


def test_rows_that_stay_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "x", 1, "p"), (2, "x", 2, "q"), (2, "x", 2, "q"), (3, None, 3, None)],
                                 "doc_id long, text string, row int, digest string")
    assert sorted(exact_copies.without_copies(docs, largest=True).collect()) == [(2, "x", 2, "q"), (3, None, 3, None)]
    assert sorted(exact_copies.without_copies(docs).collect()) == [(1, "x", 1, "p"), (3, None, 3, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.copies(docs).collect() == []
    assert exact_copies.without_copies(docs).collect() == []
