"""Job-flow graphs: what stages and statements make up each scheduled job.

For each job, the newest successful run of every work item is kept; its steps
become stage groups, ordered by step name, chained from a start node to an end
node.  Each kept run adds a timing node and one node per SQL statement inside
its stage.  ``job_flow_documents`` nests nodes and links into one JSON graph
document per job (the node/link model diagram viewers load) and writes one file
per job.

Stages and their order are aggregates over the kept runs (one row per job and
step), so the only window runs over a job's stage list, which is bounded by
the number of distinct steps, not by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dataloom.functions.text import float_text
from dataloom.operators.relational import desc_nulls_last, newest_per_key
from dataloom.plans.querylog import log_runs, statement_targets, statements_detail
from dataloom.session import materialize
from dataloom.sources.store import store_root, write_version
from dataloom.sources.tables import read_table

SUCCESS = "成功"  # the log's status word for a successful run
# the graph documents' shape
GRAPH = ("class string, nodeDataArray array<struct<key string, text string, `group` string, isGroup boolean, tipInfo string, "
         "category string, fill string, color string>>, linkDataArray array<struct<`from` string, `to` string>>")
NODE_COLUMNS = ["job", "node_key", "kind", "text", "group_key", "is_group", "tip"]


def kept_runs(log: DataFrame) -> DataFrame:
    """Newest successful run per (job, work_id): begin_time descending NULLs last, then larger id."""
    ok = log.where(F.col("sql_status") == SUCCESS)
    # pick the winners on narrow columns; only their scripts are read on
    winners = newest_per_key(ok.select("job", "work_id", "begin_time", "id"), ["job", "work_id"],
                             [*desc_nulls_last("begin_time"), F.col("id")], payload=["id"])
    return log_runs(ok.join(winners.select("id"), "id", "left_semi")).select(
        "job", "work_id", "id", "step", "sql_code", "seconds", "begin_time", "sql_status")


def _stages(kept: DataFrame) -> DataFrame:
    first = kept.where(F.col("step").isNotNull()).groupBy("job", "step").agg(
        F.min(F.struct("id", "work_id")).alias("first"))
    text = F.when(F.col("step").rlike("^[0-9]"), F.col("step")).otherwise(
        F.concat_ws(" ", F.col("first.work_id"), F.col("step")))
    return first.select("job", "step", F.concat(F.lit("stage:"), "step").alias("node_key"), text.alias("text"))


def _node(job, key, kind, text, group=None, is_group=False, tip=None):
    null = F.lit(None).cast("string")
    return [job, key.alias("node_key"), F.lit(kind).alias("kind"), text.alias("text"),
            (group if group is not None else null).alias("group_key"), F.lit(is_group).alias("is_group"),
            (tip if tip is not None else null).alias("tip")]


def job_flow_nodes(log: DataFrame) -> DataFrame:
    # the kept runs (one per work item) feed five node kinds: write them once to the checkpoint folder
    kept = materialize(kept_runs(log), "flow-kept-runs")
    stages = _stages(kept)
    jobs = stages.select("job").distinct()
    start = jobs.select(*_node(F.col("job"), F.lit("start"), "start", F.lit("Start")))
    end = jobs.select(*_node(F.col("job"), F.lit("end"), "end", F.lit("End")))
    stage_nodes = stages.select(*_node(F.col("job"), F.col("node_key"), "stage", F.col("text"), is_group=True))
    staged = kept.where(F.col("step").isNotNull() & F.col("sql_code").isNotNull())
    group = F.concat(F.lit("stage:"), F.col("step"))
    seconds = F.coalesce(float_text("seconds"), F.lit("NULL"))
    timing = staged.select(*_node(F.col("job"), F.concat(F.lit("time:"), F.col("id").cast("string")), "timing",
                                  F.concat(F.lit("0. 执行时间: "), seconds, F.lit("s")), group))
    stmts = statement_targets(statements_detail(staged))
    statements = stmts.select(*_node(
        F.col("job"), F.concat_ws(":", F.lit("stmt"), F.col("log_id").cast("string"),
                                  F.col("statement_no").cast("string")),
        "statement", F.col("title"), group, tip=F.col("statement")))
    return start.unionByName(end).unionByName(stage_nodes).unionByName(timing).unionByName(statements)


def job_flow_edges(log: DataFrame) -> DataFrame:
    stages = _stages(kept_runs(log)).select("job", "step", "node_key")
    w = Window.partitionBy("job").orderBy("step")
    ordered = stages.select("job", "node_key", F.row_number().over(w).alias("rn"),
                            F.lead("node_key").over(w).alias("next_key"))
    first = ordered.where(F.col("rn") == 1).select("job", F.lit("start").alias("from_key"),
                                                   F.col("node_key").alias("to_key"))
    chain = ordered.select("job", F.col("node_key").alias("from_key"),
                           F.coalesce(F.col("next_key"), F.lit("end")).alias("to_key"))
    return first.unionByName(chain)


def job_flow_documents(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One JSON graph document per job: {"class", "nodeDataArray", "linkDataArray"}."""
    kind = F.col("kind")
    node = F.struct(
        F.col("node_key").alias("key"), F.col("text").alias("text"), F.col("group_key").alias("group"),
        F.col("is_group").alias("isGroup"), F.col("tip").alias("tipInfo"),
        F.when(kind.isin("start", "end"), F.lit("Ellipse")).when(kind == "timing", F.lit("RoundedRectangle"))
        .alias("category"),
        F.when(kind == "start", F.lit("green")).when(kind == "end", F.lit("tomato"))
        .when(kind == "statement", F.lit("lightgreen")).alias("fill"),
        F.when(kind == "stage", F.lit("blue")).alias("color"))
    node_arrays = nodes.groupBy("job").agg(F.collect_list(node).alias("nodes"))
    link_arrays = edges.groupBy("job").agg(
        F.collect_list(F.struct(F.col("from_key").alias("from"), F.col("to_key").alias("to"))).alias("links"))
    doc = F.to_json(F.struct(F.lit("GraphLinksModel").alias("class"), F.col("nodes").alias("nodeDataArray"),
                             F.coalesce(F.col("links"), F.array()).alias("linkDataArray")))
    return node_arrays.join(link_arrays, "job", "left").select("job", doc.alias("document"))


def write_documents(docs: DataFrame, root: str) -> DataFrame:
    """Write one JSON file per job (folder ``job=<name>``) as a new output version; return what was written."""
    graph = docs.select("job", F.from_json("document", GRAPH).alias("graph")).select("job", "graph.*")
    path = write_version(graph.repartition("job"), root, fmt="json", partition_by=["job"])
    # with a schema, job names stay text: '007' is not the number 7
    written = docs.sparkSession.read.schema(f"{GRAPH}, job string").json(path)
    return written.select("job", F.to_json(F.struct("class", "nodeDataArray", "linkDataArray")).alias("document"))


def run_job_flow_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return job_flow_nodes(read_table(spark, base_dir, "exec_log"))


def run_job_flow_edges(spark, base_dir):
    return job_flow_edges(read_table(spark, base_dir, "exec_log"))


def run_job_flow_documents(spark, base_dir):
    log = read_table(spark, base_dir, "exec_log")
    docs = job_flow_documents(job_flow_nodes(log), job_flow_edges(log))
    return write_documents(docs, store_root(spark, "job_flow_documents"))
