"""One record per thing from all tables that know it: construction projects and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.plans import attributes, documents, linkage
from dataloom.plans.querylog import mined_statements, statements_detail
from dataloom.sources.tables import read_table


def project_of_rows(linked: DataFrame, registry: DataFrame) -> DataFrame:
    """Linked permit rows with the ``project`` they belong to; rows without one are left out.

    That is the registered project of the sub-project code, or else the row's own project code.
    """
    owners = registry.groupBy(F.col("sub_prj_code").alias("sub_code")).agg(F.min("prj_code").alias("owner"))
    return (linked.withColumn("sub_code", F.coalesce("sub_prj_code_auto", "sub_prj_code_force")).join(owners, "sub_code", "left")
            .withColumn("project", F.coalesce("owner", "prj_code_auto", "prj_code_force")).where("project is not null"))


def project_overview(linked: DataFrame, registry: DataFrame, scales: DataFrame, links: DataFrame) -> DataFrame:
    """Per construction project: name, sub-projects, licences, contract value, floor area, issue dates and documents.

    ``linked`` comes from ``link_records``, ``scales`` from ``attribute_table`` and ``links`` from
    ``document_permit_links``.  A licence counts once, with its largest contract price and
    floor area, however many rows it has.
    """
    areas = scales.groupBy("licence").agg(F.max("floor_area").alias("floor_area"))
    licences = (project_of_rows(linked, registry).groupBy("project", "licence")
                .agg(F.max("contract_price").alias("price"), F.min("date_of_issue").alias("first"), F.max("date_of_issue").alias("last")))
    permits = (licences.join(areas, "licence", "left").groupBy(F.col("project").alias("prj_code"))
               .agg(F.count("licence").alias("licences"), F.sum("price").alias("contract_total"),
                    F.sum("floor_area").alias("floor_area_total"), F.min("first").alias("first_issue"), F.max("last").alias("last_issue")))
    names = registry.groupBy("prj_code").agg(F.min("prj_name").alias("prj_name"), F.count_distinct("sub_prj_code").alias("sub_projects"))
    archived = links.where("prj_code is not null").groupBy("prj_code").agg(F.count_distinct("doc_id").alias("documents"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return (names.join(permits, "prj_code", "full").join(archived, "prj_code", "full")
            .select("prj_code", "prj_name", count("sub_projects"), count("licences"), "contract_total", "floor_area_total",
                    "first_issue", "last_issue", count("documents")))


def table_usage(log: DataFrame) -> DataFrame:
    """Per table name without its schema: the jobs that write and read it, and when they last did."""
    named = lambda tables, written: F.transform(tables, lambda t: F.struct(
        F.substring_index(t, ".", -1).alias("table_name"), F.lit(written).alias("written")))
    # an outer explode keeps Spark from searching each statement twice
    uses = (mined_statements(statements_detail(log))
            .select("job", "begin_time", F.explode_outer(F.concat(named(F.col("sources"), False), named(F.col("targets"), True))).alias("use"))
            .where("use is not null").groupBy("use.table_name", "use.written", "job").agg(F.max("begin_time").alias("last")))
    jobs = lambda written: F.count(F.when(F.col("written") == written, F.col("job")))
    last = lambda written: F.max(F.when(F.col("written") == written, F.col("last")))
    return uses.groupBy("table_name").agg(jobs(True).alias("writers"), jobs(False).alias("readers"),
                                          last(True).alias("last_written"), last(False).alias("last_read"))


def table_catalog(snapshots: DataFrame, rules: DataFrame, log: DataFrame) -> DataFrame:
    """Every table that snapshots, alert rules or logged scripts name: its size, whether it has a rule, and its use.

    Scripts name a table with its schema; equal names in several schemas share one row.
    """
    newest = F.max_by(F.struct("row_count", "create_time"), F.when(F.col("row_count").isNotNull(), F.struct("create_time", "id")))
    sizes = snapshots.groupBy("table_name").agg(newest.alias("newest"))
    ruled = rules.select("table_name", F.lit(True).alias("has_rule")).distinct()
    return (sizes.join(ruled, "table_name", "full").join(table_usage(log), "table_name", "full")
            .select("table_name", F.col("newest.row_count").alias("row_count"), F.col("newest.create_time").alias("counted_at"),
                    F.coalesce("has_rule", F.lit(False)).alias("has_rule"), F.coalesce("writers", F.lit(0)).alias("writers"),
                    F.coalesce("readers", F.lit(0)).alias("readers"), "last_written", "last_read"))


def run_project_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    permits, sources, registry = (read_table(spark, base_dir, n) for n in ("permits", "code_sources", "registry"))
    linked = linkage.link_records(permits, sources, registry)
    return project_overview(linked, registry, attributes.run_attribute_table(spark, base_dir),
                            documents.run_document_permit_links(spark, base_dir))


def run_table_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_catalog(*(read_table(spark, base_dir, n) for n in ("row_snapshots", "check_rules", "exec_log")))
