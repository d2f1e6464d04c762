"""Per-row cleaning of permit fields: codes, digits, ragged form fields, numbers.

Each job is a projection (or an explode) over its table: no shuffle, except
the de-duplication in ``code_prefixes`` and ``ambiguous_names``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions import text
from dataloom.sources.tables import read_table

FORM_FIELDS = ["structure", "fund_source", "builder", "supervisor", "designer", "green_level", "survey_unit"]


def code_prefixes(sources: DataFrame) -> DataFrame:
    """Every distinct non-NULL code with the project code it implies (the FS rule)."""
    codes = sources.where(F.col("code").isNotNull()).select("code").distinct()
    return codes.select("code", text.code_prefix("code").alias("prj_code"))


def digits_only(permits: DataFrame) -> DataFrame:
    """Licence and planning permit reduced to ASCII digits."""
    return permits.select("licence", text.digits_only("licence").alias("licence_digits"), "planning_permit",
                          text.digits_only("planning_permit").alias("permit_digits"))


def conform_records(df: DataFrame, fields: Sequence[str] = FORM_FIELDS, record: str = "extra",
                    id_col: str = "licence", default: str = "") -> DataFrame:
    """Force a ragged map column onto fixed string columns; absent keys get ``default``."""
    m = F.col(record)
    cols = [F.when(F.coalesce(F.map_contains_key(m, F.lit(f)), F.lit(False)), F.try_element_at(m, F.lit(f)))
            .otherwise(F.lit(default)).alias(f) for f in fields]
    return df.select(id_col, *cols)


def strip_cjk(permits: DataFrame) -> DataFrame:
    return permits.select("licence", text.strip_cjk("scale_desc").alias("stripped"))


def form_values_numeric(permits: DataFrame, record: str = "extra") -> DataFrame:
    """One row per map entry with a flag telling whether the value is a plain number."""
    entries = permits.select("licence", F.explode(record).alias("key", "value"))
    return entries.select("licence", "key", "value", text.is_numeric("value").alias("numeric"))


def extract_numbers(permits: DataFrame, column: str = "scale_desc") -> DataFrame:
    """Every unsigned number written in the text, with its 1-based position."""
    found = permits.where(F.col(column).isNotNull()).select(
        "licence", F.posexplode(text.extract_numbers(column)).alias("p", "number"))
    return found.select("licence", (F.col("p") + 1).cast("int").alias("pos"), "number",
                        F.col("number").cast("double").alias("value"))


def ambiguous_names(registry: DataFrame) -> DataFrame:
    """Project names held by several project codes; name matching picks the smallest code."""
    pairs = registry.select("prj_code", "prj_name").distinct()
    return (pairs.groupBy("prj_name").agg(F.count(F.lit(1)).alias("codes"), F.min("prj_code").alias("chosen"))
            .where(F.col("codes") > 1)
            .select("prj_name", "codes", "chosen", F.length("prj_name").alias("name_length")))


def run_code_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    return code_prefixes(read_table(spark, base_dir, "code_sources"))


def run_digits_only(spark, base_dir):
    return digits_only(read_table(spark, base_dir, "permits"))


def run_conform_records(spark, base_dir):
    return conform_records(read_table(spark, base_dir, "permits"))


def run_strip_cjk(spark, base_dir):
    return strip_cjk(read_table(spark, base_dir, "permits"))


def run_is_numeric(spark, base_dir):
    return form_values_numeric(read_table(spark, base_dir, "permits"))


def run_extract_numbers(spark, base_dir):
    return extract_numbers(read_table(spark, base_dir, "permits"))


def run_ambiguous_names(spark, base_dir):
    return ambiguous_names(read_table(spark, base_dir, "registry"))
