"""Exact copies of texts, found by merging sorted runs of digests along a tree.

Every partition sorts the digests of its texts into a run, where equal ones fall together
and become one entry with its number of texts and the id that stays.  In each round, runs
are exchanged between ``FAN_IN`` neighbouring partitions and merged, again one entry for
each digest, until a single run is left.  A run is cut by digest over all tasks, so neither
the last run nor a text that fills a third of the table ends up in one task: a digest comes
in at most one entry for each run.  The digests are whole SHA-256 values, so an entry that
is merged stands for equal texts.

The result goes back the same way: first to the runs that hold a digest, then, within its
run, to each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.session import materialize
from dataloom.sources.tables import read_table

#: how many runs are merged into one in a round
FAN_IN = 16
#: the bits of ``monotonically_increasing_id`` below the number of the partition
_ROW_BITS = 33


def _merge(entries: DataFrame, run: Column, largest: bool) -> DataFrame:
    """One entry for each digest of the merged runs; Spark sorts the entries and combines neighbours."""
    best = F.max("best") if largest else F.min("best")
    return entries.groupBy(run.alias("run"), "digest").agg(best.alias("best"), F.sum("n").alias("n"))


def _marked(numbered: DataFrame, largest: bool) -> DataFrame:
    """``numbered`` (``row, doc_id, digest``) with ``keep_id, group_size, kept``."""
    run = F.shiftright("row", _ROW_BITS)
    if largest:
        candidate = F.struct(F.col("doc_id").isNotNull().alias("rank"), "doc_id", (-F.col("row")).alias("row"))
    else:
        candidate = F.struct(F.col("doc_id").isNull().alias("rank"), "doc_id", "row")
    runs = _merge(numbered.select(run.alias("run"), "digest", candidate.alias("best"), F.lit(1).cast("long").alias("n")),
                  F.col("run"), largest)
    last_run = numbered.agg(F.max(run)).first()[0] or 0
    merged = runs
    while last_run > 0:
        merged = _merge(merged, F.floor(F.col("run") / FAN_IN), largest)
        last_run //= FAN_IN
    found = runs.select("run", "digest").join(merged.select("digest", "best", "n"), "digest")
    return (numbered.withColumn("run", run).join(found, ["run", "digest"])
            .select("row", "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                    (F.abs("best.row") == F.col("row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def copies(docs: DataFrame, largest: bool = False) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    Of rows with the same text, a null being an empty one, the row with the smallest
    ``doc_id`` stays, or with the largest.  A row without an id stays only where none has
    one; of repeated rows with the same id the first stays.  Other columns aren't read, and
    an empty table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _digest().alias("digest"))
    return _marked(materialize(rows, "text-digests"), largest).drop("row")


def without_copies(docs: DataFrame, largest: bool = False) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see ``copies``."""
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), _digest().alias("digest"), F.struct("*").alias("doc")),
                       "numbered-texts")
    kept = _marked(rows.select("row", "doc.doc_id", "digest"), largest).where("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def run_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``documents``; of equal texts the newest, with the largest id, stays."""
    return copies(read_table(spark, folder, "documents"), largest=True)
