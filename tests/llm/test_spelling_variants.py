"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dataloom.llm import spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]


def expected(counts: dict[str, int], least_length: int) -> list[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= 3}
    form, out = {}, []
    found = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    for w, others in found.items():
        if others and words[others[0]] >= 2 * words[w]:
            form[w] = others[0]
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(found[w]), words[form[w]] if w in form else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("least_length", [1, 5])
def test_equals_all_pairs(spark, least_length):
    rng = random.Random(11)
    counts = {}
    for _ in range(700):  # made-up words of few letters, so that many are near
        word = "".join(rng.choice("abé") for _ in range(rng.randint(1, 9)))
        counts[word] = rng.choice([1, 3, 3, 6, 7, 14, 30, 100])
    counts |= {"x" * 3000: 9, "x" * 3001: 18, "x" * 1500 + "y" + "x" * 1500: 40}
    df = spark.createDataFrame(list(counts.items()) + [(None, 5)], "word string, n long")
    got = [tuple(r) for r in spelling_variants.variants(df, least_length).collect()]
    assert sorted(got, key=str) == expected(counts, least_length)


def test_halves_that_many_words_share_are_cut_into_parts(spark):
    rng = random.Random(3)
    words = {"prefix" + "".join(rng.choice("abcd") for _ in range(rng.randint(4, 6))) for _ in range(400)}
    df = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    got = {r.word: (r.near, r.form) for r in spelling_variants.nearest(df, list_words=60).collect()}
    want = {w: [v for v in words if near(w, v)] for w in words}
    assert got == {w: (len(v), min(v)) for w, v in want.items() if v}


def test_counts_words_of_whole_texts(spark):
    texts = ["Été ÉTÉ, don't", None, "", "a" * 200_000, "x\n" * 3000 + "Ω x1x", "ÀÉ×b"]
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {r.word: r.n for r in spelling_variants.word_counts(df).collect()} == dict(want)
    assert spelling_variants.variants(spelling_variants.word_counts(df.limit(0))).collect() == []
