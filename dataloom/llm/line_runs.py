"""Repeated runs of lines: later copies are deleted, the first one stays.

Lines become ids, and the suffixes of all line sequences are classed by prefix
doubling: two suffixes that agree in their first h lines, and again h lines on, agree in
2h.  A class at depth h is an interval of the suffix array whose suffixes have at least
h lines in common.  It is named by a hash of its halves' names, the same in every task,
so no round needs to sort or exchange anything.  A run counts from 50 words, which are at
most 50 lines, so the doubling ends after five rounds.

Every maximal repeated run is the union of the shortest runs of at least 50 words that
start or end at its lines.  Each of these belongs to one interval; the interval's first
place keeps its lines and the others lose them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.columns import let
from dataloom.llm.shingles import mix
from dataloom.session import materialize
from dataloom.sources.tables import read_table

#: least length of a repeated run that is deleted
LEAST_WORDS = 50

_ODD = np.uint64(0x9E3779B97F4A7C15)


def suffix_classes(ids: np.ndarray, depth: int) -> list[np.ndarray]:
    """For the depths 1, 2, 4, ... up to ``depth``, the class name of each suffix that long."""
    names = [ids]
    while 2 << (len(names) - 1) <= min(depth, len(ids)):
        half = 1 << (len(names) - 1)
        names.append(mix(names[-1][:-half] * _ODD + names[-1][half:]))
    return names


def shortest_runs(ids: np.ndarray, words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and interval name of the shortest runs with enough words from, and up to, each line.

    ``words`` has the number of words of each line, at least one.
    """
    before = np.concatenate(([0], np.cumsum(words)))
    starts = np.arange(len(ids))
    stops = np.searchsorted(before, before[:-1] + least_words)
    runs = np.stack([starts, stops], axis=1)[stops <= len(ids)]
    ends = np.arange(1, len(ids) + 1)
    begins = np.searchsorted(before, before[1:] - least_words, "right") - 1
    runs = np.unique(np.concatenate((runs, np.stack([begins, ends], axis=1)[begins >= 0])), axis=0)
    starts, stops = runs[:, 0], runs[:, 1]
    lengths = stops - starts
    names = np.zeros(len(runs), dtype=np.uint64)
    for k, classes in enumerate(suffix_classes(ids, int(lengths.max(initial=1)))):
        # a run of another length is named by the two classes that cover it
        here = lengths >> k == 1
        names[here] = mix((classes[starts[here]] * _ODD + classes[stops[here] - (1 << k)]) * _ODD
                          + lengths[here].astype(np.uint64))
    return starts, stops, names


def _runs(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                lines = [line.split() for line in text.as_py().split("\n")]
                at = np.array([i for i, words in enumerate(lines) if words], dtype=np.int64)
                lines = [words for words in lines if words]
                if sum(map(len, lines)) < least_words:
                    continue
                ids = np.array([xxhash.xxh3_64_intdigest(" ".join(words).encode()) for words in lines], dtype=np.uint64)
                starts, stops, names = shortest_runs(ids, np.array([len(words) for words in lines]), least_words)
                rows.append(np.full(len(names), row))
                found.append((at[starts], at[stops - 1] + 1, names.view(np.int64)))
            if rows:
                rows = pa.array(np.concatenate(rows))
                start, stop, name = (pa.array(np.concatenate(x)) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                     start.cast(pa.int32()), stop.cast(pa.int32()), name],
                    names=["doc_id", "text_key", "start", "stop", "name"])

    return run


def later_copies(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text_key, start, stop``: the lines, counted from 0, of runs that stand somewhere before.

    The order is that of ``doc_id`` and the place in the text.  ``text_key`` is a hash of
    the text: rows that share a ``doc_id`` but not the text are different documents, while
    rows repeated in full are one document and aren't copies of each other.
    """
    texts = (documents.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
             .withColumn("text_key", F.xxhash64("text")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    runs = materialize(texts.mapInArrow(_runs(least_words), f"doc_id {kind}, text_key long, start int, stop int, name long"),
                       "line_runs")
    place = F.struct("doc_id", "text_key", "start")
    intervals = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    return (runs.join(intervals.select("name", "first"), "name").where(place != F.col("first"))
            .select("doc_id", "text_key", "start", "stop"))


def without_lines(text: Column, spans: Column) -> Column:
    """A text without the lines in ``spans`` (``start``, ``stop``)."""
    gone = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["stop"] - 1)))

    def kept(lines: Column) -> Column:
        at = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(at, lambda i: F.coalesce(F.get(lines, i), F.lit(""))), "\n")

    return let(F.split(text, "\n"), kept)


def without_later_copies(documents: DataFrame, least_words: int = LEAST_WORDS, removed: str = "n_removed") -> DataFrame:
    """``documents`` with later copies of repeated runs cut from ``text``, and the number of lines ``removed``.

    Every row stays, with all its columns; a text that is a copy from end to end becomes
    empty.  Null texts stay null.
    """
    spans = (later_copies(documents, least_words).distinct().groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    text, found = F.col("d.text").cast("string"), F.col("s.spans")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64(text) == F.col("s.text_key"))
    gone = F.size(F.array_distinct(F.flatten(F.transform(found, lambda s: F.sequence(s["start"], s["stop"] - 1)))))
    cut = F.when(found.isNull(), text).otherwise(without_lines(text, found)).alias("text")
    columns = [cut if c == "text" else F.col(f"d.`{c}`") for c in documents.columns if c != removed]
    return (documents.alias("d").join(spans.alias("s"), same, "left")
            .select(*columns, F.when(found.isNull(), 0).otherwise(gone).alias(removed)))


def run_without_later_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` without later copies of repeated lines: ``doc_id, n_removed, text``."""
    return without_later_copies(read_table(spark, folder, "documents")).select("doc_id", "n_removed", "text")
