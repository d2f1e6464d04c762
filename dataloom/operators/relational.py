"""Relational building blocks shared by the jobs.

"Newest row per key" is computed with an aggregate over a struct
(``max(struct(rank..., payload...))``) instead of a ranking window.  The aggregate
combines map-side, so a key holding a large share of all rows is reduced inside
every input task before the shuffle, where a window would sort the whole hot key
inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hashable(df: DataFrame) -> bool:
    return not any(isinstance(f.dataType, T.MapType) for f in df.schema.fields)


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key where rows that share the key are known copies.

    Copies are equal in every column, so this is a ``distinct`` over the
    columns: a hash aggregate with all columns as keys (combined map-side),
    where ``dropDuplicates`` would need a sort-based aggregate to carry
    the string columns.  Map columns cannot be hashed; then the keys decide.
    """
    return df.distinct() if _hashable(df) else df.dropDuplicates(list(keys))


def newest_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[ColumnOrName],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``rank`` tuple is largest.

    ``rank`` expressions are compared left to right, larger wins; they should
    be non-null (wrap nullable ones, e.g. ``col.isNotNull()`` then ``col``) and
    end with a unique tiebreak.  ``payload`` columns (default: all non-key
    columns) are carried from the winning row.
    """
    keys = list(keys)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    rank_fields = [_col(r).alias(f"_rank{i}") for i, r in enumerate(rank)]
    top = F.max(F.struct(*rank_fields, *[F.col(c) for c in payload])).alias("_top")
    return df.groupBy(*keys).agg(top).select(*keys, *[F.col(f"_top.{c}").alias(c) for c in payload])


def desc_nulls_last(c: ColumnOrName) -> list[Column]:
    """Rank parts for 'descending, NULLs last' under ``newest_per_key`` (larger wins)."""
    c = _col(c)
    return [c.isNotNull(), c]


def desc_nulls_first(c: ColumnOrName) -> list[Column]:
    """Rank parts for 'descending, NULLs first' (a NULL counts as the largest)."""
    c = _col(c)
    return [c.isNull(), c]


MICROS_PER_DAY = 86_400_000_000


def utc_date(c: ColumnOrName) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_end(day: ColumnOrName) -> Column:
    """The timestamp 23:59:59 UTC of a date, independent of the session time zone."""
    micros = F.unix_date(_col(day)).cast("bigint") * F.lit(MICROS_PER_DAY) + F.lit(MICROS_PER_DAY - 1_000_000)
    return F.timestamp_micros(micros)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone."""
    return F.lit(text.strip() + "+00:00").cast("timestamp")
