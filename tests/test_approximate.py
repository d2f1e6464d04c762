"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dataloom.operators.distinct import approx_distinct


def test_large_groups_use_the_sketch_within_tolerance(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 3).alias("g"), (F.col("id") % 50_000).alias("v"))
    small = spark.range(0, 40).select(F.lit(9).cast("bigint").alias("g"), F.col("id").alias("v"))
    out = {r.g: r.n for r in approx_distinct(df.unionByName(small), ["g"], {"n": "v"}).collect()}
    assert out[9] == 40
    for g in range(3):
        exact = len({v % 50_000 for v in range(g, 200_000, 3)})
        assert abs(out[g] - exact) <= 0.05 * exact
