"""Benchmark items inside documents: size-partitioned MinHash containment search.

An item is found in a document if at least 75 % of the item's five-word shingles are
there, however long the document.  Items are partitioned by their number of shingles.
Each has a MinHash sketch, its shingles with the smallest hashes, long enough in
each partition that a document holding 75 % of the item must hold several shingles of
the sketch.  Documents that do are compared with the whole item.

Everything runs as DataFrame operations.  Spark broadcasts the sketches if they are
small; otherwise it joins by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.columns import let, run_hashes, words
from dataloom.session import materialize
from dataloom.sources.tables import read_table

#: words of a shingle, and the least share of an item's shingles in hundredths
WIDTH, PERCENT = 5, 75
#: sketch shingles that a document with the item holds at least, where the item is long enough
LEAST_HITS = 3


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words in lower case; a shorter text is one run."""
    return let(words(F.lower(text)), lambda w: F.when(
        F.size(w).between(1, WIDTH - 1), F.array(F.xxhash64(w))).otherwise(run_hashes(w, WIDTH)))


def runs_of(text: Column, widths: list[int]) -> Column:
    """Hashes of all runs of each of the ``widths`` in lower case."""
    return let(words(F.lower(text)), lambda w: F.concat(*[run_hashes(w, width) for width in widths]))


def sketches(items: DataFrame) -> DataFrame:
    """``item_id, n, shingle, least`` for the sketch of each item of ``item_id, n, item_shingles``.

    Items whose size has the same power of two form a partition with one sketch length.
    ``least`` is the number of sketch shingles in any document that holds the item.
    """
    may_miss = lambda n: F.floor(n * (100 - PERCENT) / 100)
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    length = F.least(F.col("n"), may_miss(largest) + LEAST_HITS).cast("int")
    by_hash = F.array_sort(F.transform("item_shingles", lambda s: F.struct(F.xxhash64(s).alias("rank"), s.alias("shingle"))))
    return (items.select("item_id", "n", F.slice(by_hash, F.lit(1), length).alias("sketch"))
            .select("item_id", "n", (F.size("sketch") - may_miss(F.col("n"))).alias("least"), F.explode("sketch").alias("s"))
            .select("item_id", "n", "least", F.col("s.shingle").alias("shingle")))


def contained_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, item_id, n_shingles, n_shared`` for each item found in a document.

    ``text_key`` is a hash of the document's text, so rows that share a ``doc_id`` are told
    apart; repeated rows are found once.  Null and empty texts hold nothing and are found
    nowhere.  Items of under five words are found where these words stand side by side.
    """
    text = F.col("text").cast("string")
    items = materialize(benchmark.where("item_id is not null")
                        .select("item_id", F.array_distinct(shingles(text)).alias("item_shingles"), F.least(F.size(words(text)), F.lit(WIDTH)).alias("width"))
                        .withColumn("n", F.size("item_shingles")).where("n > 0").distinct(), "items")
    # the lengths of runs to look for: five words, and those of shorter items
    widths = sorted({WIDTH, *(row.width for row in items.select("width").distinct().collect())})
    sketch = materialize(sketches(items), "sketches")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    hits = (keyed.select("doc_id", "text_key", F.explode(runs_of(F.col("text"), widths)).alias("shingle"))
            .join(sketch, "shingle").distinct()
            .groupBy("doc_id", "text_key", "item_id", "least").agg(F.count("*").alias("hits")).where("hits >= least"))
    candidates = materialize(hits.select("doc_id", "text_key", "item_id"), "candidates")
    wanted = candidates.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    found = (keyed.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")
             .select("doc_id", "text_key", F.array_distinct(runs_of(F.col("text"), widths)).alias("doc_shingles"))
             .dropDuplicates(["doc_id", "text_key"]))
    c, d = candidates.alias("c"), found.alias("d")
    return (d.join(c, F.col("c.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("c.text_key") == F.col("d.text_key")))
            .join(items, "item_id")
            .select("d.doc_id", "d.text_key", "item_id", F.col("n").alias("n_shingles"),
                    F.size(F.array_intersect("doc_shingles", "item_shingles")).alias("n_shared"))
            .where(100 * F.col("n_shared") >= PERCENT * F.col("n_shingles")))


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no item of ``benchmark``, with all their columns."""
    found = contained_items(documents, benchmark).select("doc_id", "text_key").distinct()
    same = (F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
            & (F.xxhash64(F.col("d.text").cast("string")) == F.col("f.text_key")))
    return documents.alias("d").join(found.alias("f"), same, "left_anti")


def run_contained_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the table ``benchmark`` in the whole table ``documents``."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")
