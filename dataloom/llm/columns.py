"""Column expressions for words and word runs of whole texts, evaluated inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: a run of characters other than blank, tab and line ends
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even where lambdas use it for each element."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """All words of a text, in order; none for a null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def run_hashes(words: Column, width: int) -> Column:
    """One 64-bit hash for each run of ``width`` words; none for a shorter text."""
    last = F.size(words) - width
    return F.when(last >= 0, F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, width)))
                  ).otherwise(F.array().cast("array<bigint>"))
