"""Explicit schemas of the warehouse-operations tables and a reader for them.

Reading with a declared schema (instead of inferring it) keeps column types
stable across files and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # one row-count measurement of a warehouse table
    "row_snapshots": _schema(("id", _L), ("table_id", _L), ("table_name", _S), ("row_count", _L),
                             ("create_time", _TS), ("table_comments", _S), ("warning_type", _S)),
    # alert thresholds per monitored table
    "check_rules": _schema(("table_name", _S), ("drop_threshold", _D), ("rise_threshold", _D),
                           ("streak_limit", _I)),
    # one row per run of one step of a scheduled SQL job
    "exec_log": _schema(("id", _L), ("job", _S), ("work_id", _S), ("step", _S), ("work_table", _S),
                        ("tab_counts", _L), ("begin_time", _TS), ("end_time", _TS), ("seconds", _D),
                        ("sql_code", _S), ("sql_status", _S), ("sql_log", _S), ("remark", _S)),
    # construction permits waiting for project codes
    "permits": _schema(("licence", _S), ("prj_name", _S), ("sub_prj_name", _S), ("address", _S),
                       ("planning_permit", _S), ("date_of_issue", T.DateType()),
                       ("contract_price", T.DecimalType(18, 2)), ("prj_code_auto", _S),
                       ("sub_prj_code_auto", _S), ("prj_code_force", _S), ("sub_prj_code_force", _S),
                       ("scale_desc", _S), ("extra", T.MapType(_S, _S))),
    # ranked sources of codes per licence
    "code_sources": _schema(("source_no", _I), ("licence", _S), ("code", _S), ("prj_code", _S),
                            ("sub_prj_code", _S), ("sub_prj_name", _S), ("address", _S)),
    # official register of projects and sub-projects
    "registry": _schema(("prj_code", _S), ("prj_name", _S), ("sub_prj_code", _S), ("sub_prj_name", _S),
                        ("address", _S), ("planning_permit", _S)),
    # item instances of approval processes
    "approval_items": _schema(("instance", _S), ("project", _S), ("process", _S), ("process_version", _S),
                              ("item", _S), ("item_version", _S), ("department", _S)),
    # handling events of item instances
    "approval_events": _schema(("event_id", _S), ("instance", _S), ("status", _S), ("status_name", _S),
                               ("office", _S), ("handler", _S), ("handled_at", _TS), ("comment", _S)),
    # approval item definitions (fixed catalog)
    "item_defs": _schema(("process", _S), ("process_version", _S), ("item", _S), ("item_version", _S),
                         ("stage_no", _I), ("item_name", _S), ("standard_item", _S), ("milestone_flag", _S)),
    # stages of each process version (fixed catalog)
    "approval_stages": _schema(("process", _S), ("process_version", _S), ("stage_no", _I),
                               ("stage_name", _S), ("standard_stage", _S), ("milestone_type", _S)),
    # raw text files extracted from permit documents, as read from a folder
    "doc_files": _schema(("path", _S), ("modification_time", _TS), ("length", _L), ("content", T.BinaryType())),
    # generic people, places and click events used by the activity report
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
                        ("c_mktsegment", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "events": _schema(("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L), ("event_type", _S),
                      ("value", _D), ("props", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
