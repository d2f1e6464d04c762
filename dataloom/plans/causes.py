"""Why a table alerts: its last load, and which tables that load read alert as well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions.text import trim_space
from dataloom.operators.relational import newest_per_key
from dataloom.plans.joblog import FAILURE
from dataloom.plans.monitor import alert_labels, rowcount_alerts
from dataloom.plans.querylog import log_script_tables
from dataloom.session import materialize
from dataloom.sources.tables import read_table


def monitored_name(logged: str) -> Column:
    """The monitored table that a logged name means: its part after the last dot."""
    return F.substring_index(logged, ".", -1)


def alert_causes(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Per labelled table: its last load up to the alerting count, and the alerting tables that load read."""
    counted = alerts.groupBy("table_name").agg(F.max("create_time").alias("counted_at"))
    labelled = materialize(alert_labels(alerts).join(counted, "table_name"), "labelled")
    loads = (log.select("id", "begin_time", monitored_name("work_table").alias("table_name")).join(labelled, "table_name")
             .where(F.col("begin_time") <= F.col("counted_at")))
    last = materialize(newest_per_key(loads, ["table_name"], ["begin_time", "id"], payload=["id"]), "last-loads")
    # one run can be the last load of one table only, but its row may have copies
    runs = log.join(last.select("id"), "id", "left_semi").dropDuplicates(["id"])
    reads = (log_script_tables(runs).where("is_read").select(F.col("log_id").alias("id"), monitored_name("table_name").alias("input"))
             .join(labelled.select(F.col("table_name").alias("input")), "input", "left_semi"))
    inputs = (last.join(reads, "id").where(F.col("input") != F.col("table_name"))
              .groupBy("table_name").agg(F.sort_array(F.collect_set("input")).alias("alerting_inputs")))
    details = last.join(runs.select("id", "job", "work_id", "begin_time", "sql_status", "sql_log"), "id")
    failed = F.coalesce(trim_space(F.col("sql_status")) == FAILURE, F.lit(False))
    loaded = F.col("id").isNotNull()
    return (labelled.join(details, "table_name", "left").join(inputs, "table_name", "left")
            .select("table_name", "label", "counted_at", F.col("id").alias("log_id"), "job", "work_id", "begin_time", "sql_status",
                    "sql_log", F.when(loaded, failed).alias("failed"),
                    F.when(loaded, F.coalesce("alerting_inputs", F.array().cast("array<string>"))).alias("alerting_inputs")))


def run_alert_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshots, rules, log = (read_table(spark, base_dir, t) for t in ("row_snapshots", "check_rules", "exec_log"))
    return alert_causes(rowcount_alerts(snapshots, rules), log)
