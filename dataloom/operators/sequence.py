"""Previous rows and running totals that stay balanced when one key holds a large share of the rows.

A window partitioned by the key puts every row of a key into one task.  Here
the rows are instead range-partitioned on (key, order...), which cuts even a
single hot key across several partitions of similar size; each partition
takes the previous row inside itself with a window over the partition, and
the first row of each partition takes the last row of the nearest earlier
non-empty partition (a table with one row per partition, broadcast).  Running totals add
what earlier partitions hold of the same key in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dataloom.session import materialize


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of the same
    ``key`` in ``order`` (ties must be broken by ``order``), NULL on a key's first row.

    Also adds ``has_prev``.  ``partitions`` defaults to Spark's choice.
    """
    order = list(order)
    carry = list(carry)
    ranged = df.repartitionByRange(*([partitions] if partitions else []), key, *order).withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part").orderBy(key, *order)
    # range bounds come from sampling, which depends on row order after a shuffle: the
    # partitioned rows are written once so both uses below see the same partitions
    local = materialize(ranged.select(
        "*", F.lag(key).over(w).alias("_prev_key"),
        *[F.lag(c).over(w).alias(f"_local_{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_part_first")), "previous-rows")
    last = F.max(F.struct(F.col(key).alias("k"), *[F.col(o) for o in order],
                          *[F.col(c).alias(f"v_{c}") for c in carry])).alias("last")
    bounds = local.groupBy("_part").agg(last)
    # one row per partition: bounded by the partition count, so broadcasting it is safe
    bounds = bounds.select("_part", F.lag("last").over(Window.orderBy("_part")).alias("_before"))
    joined = local.join(F.broadcast(bounds), "_part", "left")
    from_before = F.col("_part_first") & (F.col("_before.k") == F.col(key))
    has_prev = F.coalesce(from_before, F.lit(False)) | (~F.col("_part_first") & (F.col("_prev_key") == F.col(key)))
    prevs = [F.when(~F.col("_part_first") & (F.col("_prev_key") == F.col(key)), F.col(f"_local_{c}"))
             .when(from_before, F.col(f"_before.v_{c}")).alias(f"prev_{c}") for c in carry]
    return joined.select(*df.columns, *prevs, has_prev.alias("has_prev"))


_RUNNING = {
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)),
}


def with_running(df: DataFrame, key: str, order: Sequence[str], values: Mapping[str, tuple[str, str]],
                 partitions: int | None = None) -> DataFrame:
    """Add ``out`` for each ``out -> ("max" or "sum", column)``: over all rows of the same ``key`` that
    come before this one in ``order`` (ties must be broken by ``order``), NULL where none has a value.
    """
    ranged = df.repartitionByRange(*([partitions] if partitions else []), key, *order).withColumn("_part", F.spark_partition_id())
    before = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # written once for the same reason as above
    local = materialize(ranged.select("*", *[_RUNNING[how][0](c).over(before).alias(f"_local_{out}") for out, (how, c) in values.items()]),
                        "running-rows")
    totals = local.groupBy("_part", key).agg(*[_RUNNING[how][0](c).alias(out) for out, (how, c) in values.items()])
    # only the last key of a partition can go on in the next one
    last = totals.groupBy("_part").agg(F.max_by(F.struct(*values), key).alias("t"), F.max(key).alias("k"))
    so_far = Window.partitionBy("k").orderBy("_part")
    carried = last.select("_part", F.struct("k", *[_RUNNING[how][0](f"t.{out}").over(so_far).alias(out) for out, (how, _) in values.items()]).alias("c"))
    # one row per partition: bounded by the partition count, so broadcasting it is safe
    carried = carried.select("_part", F.lag("c").over(Window.orderBy("_part")).alias("_before"))
    joined = local.join(F.broadcast(carried), "_part", "left")
    earlier = lambda out: F.when(F.col("_before.k") == F.col(key), F.col(f"_before.{out}"))
    return joined.select(*df.columns, *[_RUNNING[how][1](F.col(f"_local_{out}"), earlier(out)).alias(out) for out, (how, _) in values.items()])
