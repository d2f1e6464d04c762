"""Distinct counts from mergeable sketches: exact for small groups, close for large ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], values: Mapping[str, str], log_size: int = 14) -> DataFrame:
    """Per ``keys``: for each ``out -> value`` pair, the distinct count of ``value``.

    A theta sketch keeps up to ``2 ** log_size`` hashes, so smaller groups are counted
    exactly and larger ones within about one percent.  Sketches merge map-side, in one pass
    over the rows.
    """
    sketches = {out: F.theta_sketch_agg(value, log_size) for out, value in values.items()}
    return df.groupBy(*keys).agg(*[F.coalesce(F.theta_sketch_estimate(s), F.lit(0)).cast("bigint").alias(out)
                                   for out, s in sketches.items()])
