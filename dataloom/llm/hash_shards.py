"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to its shard.  It starts with
one shard for all; only shards over the byte limit are split on another bit.  Dense
ranges of hashes so get more bits than sparse ones, and adding documents splits single
shards only.

Sizes are summed by hash prefix before anything is compared, so the directory costs one
pass over hashes and sizes for each twelve bits it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.session import materialize
from dataloom.sources.tables import read_table

#: most bytes of text in a shard
LIMIT_BYTES = 64 << 20
#: bits decided in one pass
STEP = 12


def _prefix(depth: int) -> Column:
    """The leading ``depth`` bits of ``hash``."""
    return F.shiftrightunsigned("hash", 64 - depth)


def _split(sizes: DataFrame, depth: int, limit: int) -> DataFrame:
    """``leaf, total, bits`` for each prefix of ``depth`` bits; ``bits`` are those of its shard, null if it is too large.

    ``sizes`` has ``hash`` and ``n_bytes`` of rows whose shard has more than ``depth - STEP`` bits.
    """
    leaves = sizes.groupBy(_prefix(depth).alias("leaf")).agg(F.sum("n_bytes").alias("total"))
    bits = F.explode(F.sequence(F.lit(depth - STEP + (depth > STEP)), F.lit(depth))).alias("bits")
    prefix = F.expr(f"shiftrightunsigned(leaf, {depth} - bits)")
    levels = leaves.select("leaf", "total", bits).withColumn("prefix", prefix)
    fitting = levels.groupBy("bits", "prefix").agg(F.sum("total").alias("sum")).where(F.col("sum") <= limit)
    return (levels.join(fitting.select("bits", "prefix", F.lit(True).alias("fits")), ["bits", "prefix"], "left")
            .groupBy("leaf").agg(F.max("total").alias("total"), F.min(F.when(F.col("fits"), F.col("bits"))).alias("bits")))


def _overflow(rows: DataFrame, limit: int) -> DataFrame:
    """Shards for rows whose hashes are the same in all decided bits, in pages that fit the limit.

    Such rows are copies of one document.  They are numbered by task, then across tasks,
    so no task gets all copies.
    """
    placed = materialize(rows.withColumn("task", F.spark_partition_id()), "overflow")
    counts = placed.groupBy("hash", "task").agg(F.count("*").alias("n"), F.max("n_bytes").alias("most"))
    before = Window.partitionBy("hash").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("hash", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.max("most").over(Window.partitionBy("hash")).alias("most"))
    own = F.row_number().over(Window.partitionBy("hash", "task").orderBy("n_bytes")) - 1
    page = F.floor((F.col("before") + F.col("own")) / F.greatest(F.lit(1), F.floor(limit / F.col("most"))))
    return (placed.withColumn("own", own).join(counts, ["hash", "task"])
            .select("key", "n_bytes", F.concat(F.lpad(F.bin("hash"), 64, "0"), F.lit("-"), page.cast("string")).alias("shard")))


def shards(documents: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """``doc_id, n_bytes, shard`` for each row; ``shard`` is the hash prefix in binary digits.

    No shard holds more than ``limit`` bytes of text, unless a single document does; that
    one has a shard of its own.  Null texts have no bytes.  Copies of one row share their
    hash; where they alone pass the limit, the shard has numbered pages.
    """
    return _place(documents, F.col("doc_id"), limit).withColumnRenamed("key", "doc_id")


def _place(documents: DataFrame, key: Column, limit: int) -> DataFrame:
    """``key, n_bytes, shard`` for each row of ``documents``."""
    left = materialize(documents.select(
        key.alias("key"), F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(F.col("doc_id"), F.col("text").cast("string")).alias("hash")), "sizes")
    out = None
    for depth in range(STEP, 61, STEP):
        leaves = materialize(_split(left, depth, limit), "shards")
        placed = left.join(leaves, _prefix(depth) == F.col("leaf"))
        digits = F.expr(f"substring(lpad(bin(leaf), {depth}, '0'), 1, bits)")
        done = placed.where("bits is not null").select("key", "n_bytes", digits.alias("shard"))
        out = done if out is None else out.unionByName(done)
        if not leaves.where("bits is null").head(1):
            return out
        left = placed.where("bits is null").select("key", "n_bytes", "hash")
    return out.unionByName(_overflow(left, limit))


def write_shards(documents: DataFrame, path: str, limit: int = LIMIT_BYTES) -> None:
    """Write ``documents`` as Parquet with one folder for each shard.

    Each row is written once, also where ids are null or repeated.  A column ``shard`` of
    the documents gives way to the folder's.
    """
    rows = materialize(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    placed = _place(rows.select("row", "doc.doc_id", "doc.text"), F.col("row"), limit)
    (rows.join(placed.select(F.col("key").alias("row"), F.col("shard").alias("__shard")), "row").select("doc.*", "__shard")
     .drop("shard").withColumnRenamed("__shard", "shard").repartition("shard").write.partitionBy("shard").parquet(path))


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards for the whole table ``documents``."""
    return shards(read_table(spark, folder, "documents"))
