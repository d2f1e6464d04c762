"""Typed attributes from the free-text building scale of a permit.

A scale description such as ``总建筑面积：3356.7㎡，其中计容面积：2025.17㎡，建筑层数：地上九层``
is cut into clauses; each clause ``key:value`` yields a number, its unit and the
raw value text.  The parse is a pure per-row column expression (string
functions inside higher-order array functions), so it needs no shuffle and no
Python worker:

* ``attribute_pairs`` explodes the parsed clauses into long rows;
* ``attribute_table`` folds them into ten typed columns per input row, where
  the pair with the largest clause position wins for each column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions.text import numeral_value
from dataloom.sources.tables import read_table

PAIR_TYPE = "struct<pos:int,key:string,value:double,unit:string,raw:string>"

# accepted keys (synonyms) for each attribute column
ALIASES: dict[str, list[str]] = {
    "floor_area": ["总建筑面积", "建筑面积"],
    "land_area": ["用地面积"],
    "counted_area": ["其中计容面积", "计容面积"],
    "uncounted_area": ["不计容面积"],
    "footprint_area": ["基底面积"],
    "area_above": ["其中地上建筑面积", "地上建筑面积"],
    "area_below": ["其中地下室建筑面积", "地下建筑面积", "地下室建筑面积"],
    "height": ["建筑高度"],
    "floors_above": ["建筑层数", "地上"],
    "floors_below": ["地下", "地下层数"],
}
INT_COLUMNS = {"floors_above", "floors_below"}


def scale_clauses(text) -> Column:
    """Unify full-width punctuation, delete spaces, keep the first sentence, split at commas."""
    t = F.translate(F.col(text) if isinstance(text, str) else text, "：，；;（）", ":,,,,,")
    t = F.regexp_replace(t, " ", "")
    t = F.substring_index(t, "。", 1)
    return F.split(t, ",", -1)


def parse_clause(clause: Column, pos: Column) -> Column:
    """One clause to a (pos, key, value, unit, raw) struct, or NULL when it yields nothing."""
    key = F.regexp_extract(clause, r"(?s)^(.*):", 1)
    value = F.regexp_extract(clause, r"(?s)^.*:(.*)$", 1)
    floors = numeral_value(F.regexp_extract(value, r"^地[上下](\S{0,4})层", 1))
    decimal = value.contains(".")
    dec, num = r"([0-9]+\.[0-9]+)([^0-9]+)", r"([0-9]+)([^0-9]+)"
    number = F.when(decimal, F.regexp_extract(value, dec, 1)).otherwise(F.regexp_extract(value, num, 1))
    unit = F.when(decimal, F.regexp_extract(value, dec, 2)).otherwise(F.regexp_extract(value, num, 2))
    whole = value.try_cast("double")

    def pair(v: Column, u: Column, raw: Column = value) -> Column:
        return F.struct(pos.cast("int").alias("pos"), key.alias("key"), v.cast("double").alias("value"),
                        u.cast("string").alias("unit"), raw.alias("raw"))

    none = F.lit(None).cast(PAIR_TYPE)
    return (F.when(~clause.contains(":"), none)
            .when(value.contains("、"), pair(F.lit(None), F.lit(None)))
            .when(value.rlike(r"^地[上下]\S{0,4}层"),
                  F.when(floors > 0, pair(floors, F.lit(None))).otherwise(none))
            .when(number != "",
                  F.when(number.cast("double") > 0, pair(number.cast("double"), unit)).otherwise(none))
            .when(value.rlike("^[0-9]") & (whole > 0), pair(whole, F.lit(None)))
            .otherwise(none))


def parsed_pairs(text) -> Column:
    """Array of parsed clauses (NULL entries for clauses that yield nothing)."""
    return F.transform(scale_clauses(text), lambda c, i: parse_clause(c, i + 1))


def attribute_pairs(permits: DataFrame, text: str = "scale_desc", id_col: str = "licence") -> DataFrame:
    """Long (id, pos, key, value, unit, raw) rows for every clause that yields a value or a list."""
    return (permits.select(id_col, F.explode(parsed_pairs(text)).alias("p"))
            .where(F.col("p").isNotNull())
            .select(id_col, "p.pos", "p.key", "p.value", "p.unit", "p.raw"))


def _key_in(keys: list[str]):
    return lambda p: p["key"].isin(keys)


def attribute_table(permits: DataFrame, text: str = "scale_desc", id_col: str = "licence",
                    aliases: dict[str, list[str]] = ALIASES) -> DataFrame:
    """One row per input row with one typed column per attribute (NULL where nothing maps or the number is too large)."""
    valued = F.filter(parsed_pairs(text), lambda p: p.isNotNull() & p["value"].isNotNull())
    cols = []
    for name, keys in aliases.items():
        hits = F.filter(F.col("_pairs"), _key_in(keys))
        last = F.element_at(hits, -1)["value"]
        cols.append(F.when(F.size(hits) > 0, last).try_cast("int" if name in INT_COLUMNS else "double").alias(name))
    return permits.select(id_col, valued.alias("_pairs")).select(id_col, *cols)


def _permits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "permits").select("licence", "scale_desc")


def run_attribute_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribute_pairs(_permits(spark, base_dir))


def run_attribute_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribute_table(_permits(spark, base_dir))
