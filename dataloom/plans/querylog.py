"""Mining the SQL execution log: statements, their targets, and table lineage.

Every job here is a projection and explode over the log (pattern matching on
each script, no shuffle) plus at most one aggregation.  Rows that share an id are
copies of one run.  Where a job returns the scripts themselves, copies are
removed first; where it returns table names, scripts are mined where they are
read and copies are removed from the narrow results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions import sqltext
from dataloom.sources.tables import read_table

EDGE_COLUMNS = ["source_table", "source_schema", "target_table", "target_schema", "job", "step", "sql_code",
                "statement_no", "work_id", "error", "execution_time", "log_id"]
RUN_COLUMNS = ["id", "job", "work_id", "step", "sql_code", "seconds", "begin_time", "sql_status"]


def log_runs(log: DataFrame) -> DataFrame:
    """One row per run id with the columns the miners read."""
    return log.select(*RUN_COLUMNS).dropDuplicates(["id"])


def scripts(runs: DataFrame) -> DataFrame:
    """Runs with their comment-free script and an unbalanced-quote flag."""
    clean = sqltext.strip_comments("sql_code")
    return (runs.where(F.col("sql_code").isNotNull())
            .withColumn("script", clean)
            .withColumn("unbalanced", sqltext.has_unbalanced_quote(F.col("script"))))


def statements_detail(runs: DataFrame) -> DataFrame:
    """One row per statement with the run's metadata (internal, wider than ``log_statements``)."""
    s = scripts(runs).where(~F.col("unbalanced"))
    exploded = s.select(F.col("id").alias("log_id"), "job", "work_id", "step", "seconds", "begin_time",
                        "sql_status", F.posexplode(sqltext.split_statements(F.col("script"))).alias("p", "statement"))
    return exploded.withColumn("statement_no", (F.col("p") + 1).cast("int")).drop("p")


def log_statements(log: DataFrame) -> DataFrame:
    """Every logged script split into comment-free statements, numbered from 1."""
    return statements_detail(log_runs(log)).select("log_id", "job", "work_id", "step", "statement_no", "statement")


def _split_name(name: F.Column, part: int) -> F.Column:
    has_dot = name.contains(".")
    if part == 0:
        return F.when(has_dot, F.regexp_extract(name, r"(?s)^(.*)\.", 1))
    return F.when(has_dot, F.substring_index(name, ".", -1)).otherwise(name)


def statement_targets(statements: DataFrame) -> DataFrame:
    """Adds verb, schema, table and display title to statement rows."""
    staged = statements.withColumn("_body", sqltext.statement_body(F.col("statement")))
    staged = staged.withColumn("verb", sqltext.leading_verb(F.col("_body")))
    staged = staged.withColumn("_target", sqltext.statement_target(F.col("verb"), F.col("_body")))
    name = F.col("_target")
    out = (staged.withColumn("schema", _split_name(name, 0)).withColumn("table", _split_name(name, 1))
           .drop("_target", "_body"))
    titled = F.format_string("%d. %s %s.\n%s", F.col("statement_no"), F.col("verb"),
                             F.coalesce(F.col("schema"), F.lit("")), F.coalesce(F.col("table"), F.lit("")))
    untitled = F.concat(F.col("statement_no").cast("string"), F.lit(". "),
                        F.substring("statement", 1, 35), F.lit(" ..."))
    return out.withColumn("title", F.when(F.col("verb").isNotNull(), titled).otherwise(untitled))


def log_statement_targets(log: DataFrame) -> DataFrame:
    return (statement_targets(statements_detail(log))
            .select("log_id", "statement_no", "verb", "schema", "table", "title").distinct())


def _with_reason(statements: DataFrame) -> DataFrame:
    """Adds ``_blanked`` (literals blanked, computed once) and the reject reason ``error``."""
    blanked = statements.withColumn("_blanked", sqltext.blank_literals(F.col("statement")))
    return blanked.withColumn("error", sqltext.reject_reason(F.col("statement"), F.col("_blanked")))


def mined_statements(statements: DataFrame) -> DataFrame:
    """Accepted statements with their distinct sources and targets."""
    b = F.col("_blanked")
    return (_with_reason(statements).where(F.col("error").isNull())
            .withColumn("sources", sqltext.lineage_sources(b))
            .withColumn("targets", sqltext.lineage_targets(b))
            .drop("_blanked"))


def lineage_edges_detail(statements: DataFrame) -> DataFrame:
    """Source x target pairs of each accepted statement, with run metadata (incl. status and time)."""
    mined = mined_statements(statements)
    # a plain explode would have Spark test each list for entries first, and search the statement again for that
    pairs = (mined.select("*", F.explode_outer("sources").alias("src"))
             .select("*", F.explode_outer("targets").alias("dst")).where("src is not null and dst is not null"))
    return pairs.select(
        F.col("src").alias("source_table"), _split_name(F.col("src"), 0).alias("source_schema"),
        F.col("dst").alias("target_table"), _split_name(F.col("dst"), 0).alias("target_schema"),
        "job", "step", F.col("statement").alias("sql_code"), "statement_no", "work_id",
        F.lit(None).cast("string").alias("error"), F.col("seconds").alias("execution_time"), "log_id",
        "sql_status", "begin_time")


def log_lineage_edges(log: DataFrame) -> DataFrame:
    return lineage_edges_detail(statements_detail(log_runs(log))).select(*EDGE_COLUMNS)


def log_lineage_rejects(log: DataFrame) -> DataFrame:
    """Scripts with an unbalanced quote, and statements the patterns cannot mine, each with a reason."""
    runs = log_runs(log)
    null = F.lit(None).cast("string")
    scripts_bad = scripts(runs).where(F.col("unbalanced")).select(
        null.alias("source_table"), null.alias("source_schema"), null.alias("target_table"),
        null.alias("target_schema"), "job", "step", "sql_code", F.lit(None).cast("int").alias("statement_no"),
        "work_id", F.lit("unbalanced quote").alias("error"), F.col("seconds").alias("execution_time"),
        F.col("id").alias("log_id"))
    stmts_bad = _with_reason(statements_detail(runs)).where(F.col("error").isNotNull()).select(
        null.alias("source_table"), null.alias("source_schema"), null.alias("target_table"),
        null.alias("target_schema"), "job", "step", F.col("statement").alias("sql_code"), "statement_no",
        "work_id", "error", F.col("seconds").alias("execution_time"), "log_id")
    return scripts_bad.unionByName(stmts_bad)


def log_script_tables(log: DataFrame) -> DataFrame:
    """Per script, every table it reads (qualified sources) or writes (targets)."""
    mined = mined_statements(statements_detail(log))  # copies of a run give the same flags
    reads = mined.select("log_id", "job", F.explode("sources").alias("table_name"),
                         F.lit(True).alias("r"), F.lit(False).alias("w"))
    writes = mined.select("log_id", "job", F.explode("targets").alias("table_name"),
                          F.lit(False).alias("r"), F.lit(True).alias("w"))
    return (reads.unionByName(writes).groupBy("log_id", "job", "table_name")
            .agg(F.max("r").alias("is_read"), F.max("w").alias("is_written")))


def table_writers(log: DataFrame) -> DataFrame:
    """Per written table: the jobs writing it, number of writes, last write, and whether it is shared."""
    t = statement_targets(statements_detail(log))
    target = F.when(F.col("schema").isNotNull(), F.concat_ws(".", "schema", "table")).otherwise(F.col("table"))
    writes = (t.where(F.lower("verb").isin(*sqltext.WRITE_VERBS) & F.col("table").isNotNull())
              .select("log_id", "statement_no", target.alias("target_table"), "job", "begin_time").distinct())
    return (writes.groupBy("target_table")
            .agg(F.sort_array(F.collect_set("job")).alias("jobs"), F.count(F.lit(1)).alias("writes"),
                 F.max("begin_time").alias("last_write"))
            .withColumn("shared", F.size("jobs") > 1))


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "exec_log")


def run_log_statements(spark, base_dir):
    return log_statements(_log(spark, base_dir))


def run_log_statement_targets(spark, base_dir):
    return log_statement_targets(_log(spark, base_dir))


def run_log_lineage_edges(spark, base_dir):
    return log_lineage_edges(_log(spark, base_dir))


def run_log_lineage_rejects(spark, base_dir):
    return log_lineage_rejects(_log(spark, base_dir))


def run_log_script_tables(spark, base_dir):
    return log_script_tables(_log(spark, base_dir))


def run_table_writers(spark, base_dir):
    return table_writers(_log(spark, base_dir))
