"""Previous-row lookup over range partitions equals a per-key window, including a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dataloom.operators.sequence import with_previous, with_running


def test_matches_window_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [("hot", rng.randint(0, 50), i, f"s{rng.randint(0, 3)}") for i in range(600)]
    rows += [(f"k{rng.randint(0, 40)}", rng.randint(0, 50), 1000 + i, f"s{rng.randint(0, 3)}") for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v string")
    got = with_previous(df, "k", ["t", "id"], ["v", "t"], partitions=7)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"),
                     (F.row_number().over(w) > 1).alias("has_prev"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # the hot key is spread over several partitions
    parts = df.repartitionByRange(7, "k", "t", "id").where("k = 'hot'").select(F.spark_partition_id()).distinct()
    assert parts.count() > 1


def test_running_totals_match_a_window_with_a_hot_key(spark):
    rng = random.Random(9)
    keys = ["hot"] * 6 + ["a", "b", "z"]
    rows = [(rng.choice(keys), rng.randint(0, 50), i, rng.choice([None, rng.randint(-9, 9)])) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v int")
    got = with_running(df, "k", ["t", "id"], {"total": ("sum", "v"), "top": ("max", "v")}, partitions=7)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.sum("v").over(w), F.max("v").over(w))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))


def test_newest_per_key_matches_ranking_window(spark):
    from dataloom.operators.relational import desc_nulls_first, newest_per_key

    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 5 + ["a", "b", "c"]), rng.choice([None, 1, 2, 3, 4]), i, f"p{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t int, id int, payload string")
    got = newest_per_key(df, ["k"], [*desc_nulls_first("t"), F.col("id")], payload=["t", "id", "payload"])
    w = Window.partitionBy("k").orderBy(F.col("t").desc_nulls_first(), F.col("id").desc())
    want = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("k", "t", "id", "payload")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
