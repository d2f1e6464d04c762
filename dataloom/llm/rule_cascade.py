"""Quality rules in a short-circuit cascade.

A document goes through rules until one rejects it.  On a sample, each rule's
running time and share of rejections are measured; rules that reject most per
second go first, so that bad documents leave early and dear rules see few of them.
The order never changes which documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.columns import WORD, let, run_hashes, words
from dataloom.session import materialize
from dataloom.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: words of the windows that count as repeated
WINDOW = 8
#: documents on which rules are timed
SAMPLE_ROWS = 2000


def _count(pattern: str, text: str = "text") -> Column:
    """Characters of a text outside ``pattern`` don't count."""
    return F.length(F.regexp_replace(text, pattern, ""))


def covered_words(hashes: Column) -> Column:
    """Words in windows that occur twice or more, given the hash of each window in order."""

    def sorted_places(h: Column) -> Column:
        return F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))

    def repeated(s: Column) -> Column:
        twin = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        return F.array_sort(F.transform(F.filter(s, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.coalesce(F.least(F.lit(WINDOW), F.get(at, i + 1) - x), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
               .otherwise(let(sorted_places(h), lambda s: let(repeated(s), covered))))


def measured(documents: DataFrame) -> DataFrame:
    """Add the base counts to ``doc_id, text``; a null text counts as empty."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return (documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .withColumn("words", words(F.col("text")))
            .select("doc_id", "text", F.size("words").cast("long").alias("n_words"),
                    _count(r"[\x20\x09-\x0D]+").cast("long").alias("word_chars"),
                    _count(f"[^{SYMBOLS}]+").cast("long").alias("n_symbols"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    covered_words(run_hashes(F.col("words"), WINDOW)).cast("long").alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))


@dataclass(frozen=True)
class Rule:
    """A named condition on text and base counts that rejects a document."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    text = F.col("text")
    echoes = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]{1,40}) \1(?![^\x20\x09-\x0D])"))
    return [
        Rule("symbols", 100 * F.col("n_symbols") > 3 * F.col("word_chars")),
        Rule("repeated lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
        Rule("capitals", 100 * _count(r"\P{Lu}+") > 30 * F.col("word_chars")),
        Rule("exclamations", 100 * _count("[^!]+") > 3 * F.col("word_chars")),
        Rule("echoed words", 100 * echoes > 10 * F.col("n_words")),
        Rule("word length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
    ]


def ordered_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second on a sample with the base counts, best first."""
    gains = []
    for rule in rules:
        asked = sample.agg(F.count_if(rule.rejects), F.count("*"))
        asked.first()  # compiles the rule
        began = time.perf_counter()
        rejected, rows = asked.first()
        gains.append((rejected / max(rows, 1) / (time.perf_counter() - began), rule.name, rule))
    return [rule for *_, rule in sorted(gains, key=lambda x: (-x[0], x[1]))]


def judged(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Base counts of each row, whether it is kept, and the rule that rejected it.

    Documents that fail the base conditions (under 20 words, or over 30 % of the words in
    repeated windows) are rejected before any rule.  Repeated rows are judged alike;
    other columns are ignored.
    """
    texts = materialize(documents.select("doc_id", "text").limit(SAMPLE_ROWS), "rule_sample")
    sample = materialize(measured(texts), "rule_sample")
    verdict = F.when(F.col("base_failed"), F.lit("base"))
    for rule in ordered_rules(sample, default_rules() if rules is None else rules):
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return (measured(documents).withColumn("rejected_by", verdict)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.col("rejected_by").isNull().alias("kept"), "rejected_by"))


def run_judged(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' verdict on every document of the table ``documents``."""
    return judged(read_table(spark, folder, "documents"))
