"""When logged runs happen: fresh inputs, simultaneous runs, and chains of loads that wait for each other.

Runs are compared in time by sorting what happens to each table, or to the whole
warehouse, over range partitions (``operators.sequence``).  No run is paired with all
others that it overlaps, and a table that most runs read is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.operators.relational import utc_date
from dataloom.operators.sequence import with_running
from dataloom.plans.joblog import SUCCESS, status_trimmed
from dataloom.plans.querylog import log_script_tables
from dataloom.session import materialize
from dataloom.sources.tables import read_table


def _runs(log: DataFrame) -> DataFrame:
    """One row per run, without its script."""
    return log.select("id", "job", "work_table", "begin_time", "end_time", status_trimmed().alias("status")).distinct()


def script_inputs(log: DataFrame) -> DataFrame:
    """``log_id, table_name`` of every table that a logged script reads."""
    return log_script_tables(log).where("is_read").select("log_id", "table_name")


def _latest_end(events: DataFrame) -> DataFrame:
    """For each read, the latest end among the loads before it, loads by the same run left out.

    ``events`` has ``key``, ``time``, ``turn`` and ``id`` to order by, and ``load``
    (``end, id``) for loads.  The second latest end so far is the largest of those that came
    second when a load arrived.
    """
    order = ["time", "turn", "id"]
    first = with_running(events, "key", order, {"best": ("max", "load")})
    beaten = F.when(F.col("best").isNotNull() & F.col("load").isNotNull(), F.least("load", "best"))
    second = with_running(first.withColumn("beaten", beaten), "key", order, {"next": ("max", "beaten")})
    return second.where("load is null").withColumn("latest", F.when(F.col("best.id") == F.col("id"), F.col("next.end")).otherwise(F.col("best.end")))


def input_freshness(log: DataFrame, inputs: DataFrame) -> DataFrame:
    """How old the tables were that each run read, and whether another run was reloading them meanwhile.

    ``inputs`` comes from ``script_inputs``.  ``loaded_at`` is the last end of a successful
    load up to the run's begin.  ``reloading`` tells whether a load of any status overlapped
    the run; it is NULL for a run without an end.
    """
    runs = _runs(log)
    reads = (inputs.join(runs.where("begin_time is not null"), F.col("log_id") == F.col("id"))
             .select("id", "job", "table_name", "begin_time", "end_time"))
    loads = runs.where("end_time is not null").withColumnRenamed("work_table", "table_name")

    def events(rows: DataFrame, kind: str, time: str, turn: int, load: Column) -> DataFrame:
        return rows.select(F.concat(F.lit(kind), "table_name").alias("key"), F.col(time).alias("time"), F.lit(turn).alias("turn"), "id",
                           load.alias("load"), "job", "table_name", "begin_time")

    load = F.struct(F.col("end_time").alias("end"), "id")
    none = F.lit(None).cast("struct<end:timestamp,id:bigint>")
    # a load that ends as a run begins is in time; one that begins as a run ends doesn't overlap it
    done = events(loads.where(F.col("status") == SUCCESS), "done ", "end_time", 0, load).unionByName(events(reads, "done ", "begin_time", 1, none))
    busy = (events(loads.where("begin_time is not null"), "busy ", "begin_time", 1, load)
            .unionByName(events(reads.where("end_time is not null"), "busy ", "end_time", 0, none)))
    found = _latest_end(done.unionByName(busy))
    is_done = F.col("key").startswith("done ")
    overlaps = F.coalesce(F.col("latest") > F.col("begin_time"), F.lit(False))
    per_input = found.groupBy(F.col("id").alias("log_id"), "table_name", "job", "begin_time").agg(
        F.max(F.when(is_done, F.col("latest"))).alias("loaded_at"), F.max(F.when(~is_done, overlaps)).alias("reloading"))
    age = (F.unix_micros("begin_time") - F.unix_micros("loaded_at")) / F.lit(3_600_000_000.0)
    return per_input.select("log_id", "table_name", "job", "begin_time", "loaded_at", age.alias("age_hours"), "reloading")


def concurrent_runs(log: DataFrame) -> DataFrame:
    """How many runs are under way from each moment at which one begins or ends until the next such moment.

    A run that ends as another begins doesn't overlap it.  Runs without both times, or that
    end no later than they begin, aren't counted.
    """
    runs = log.where("begin_time < end_time").select("id", "begin_time", "end_time").distinct()
    change = F.explode(F.array(F.struct(F.col("begin_time").alias("moment"), F.lit(1).alias("change")),
                               F.struct(F.col("end_time").alias("moment"), F.lit(-1).alias("change"))))
    moments = (runs.select(change.alias("c")).select("c.*").groupBy("moment").agg(F.sum("change").alias("change"))
               .withColumn("log", F.lit(0)))
    # what ran before a moment ran from the moment before it
    known = with_running(moments, "log", ["moment"], {"since": ("max", "moment"), "running": ("sum", "change")})
    between = known.where("since is not null").select(F.col("since").alias("moment"), F.col("moment").alias("until"), "running")
    last = moments.agg(F.max("moment").alias("moment")).where("moment is not null").select(
        "moment", F.lit(None).cast("timestamp").alias("until"), F.lit(0).cast("long").alias("running"))
    most = between.agg(F.max("running").alias("most"))
    return (between.unionByName(last).join(F.broadcast(most), F.col("running") == F.col("most"), "left")
            .select("moment", "until", "running", F.col("most").isNotNull().alias("peak")))


def slowest_load_chain(log: DataFrame, inputs: DataFrame) -> DataFrame:
    """For each UTC day and loaded table, the chain of loads with the longest total run time that led to it.

    A successful load follows one that ended before it began, on the same day, and filled a
    table that its script reads (``inputs``, from ``script_inputs``).  Of equal chains the
    one with the smaller id counts, compared from the last load back, then the longer.

    Round n finds, for every load, the best chain of n loads that ends with it: from a running
    maximum over the chains of one load less, for each day and table.  Only loads that end
    such a chain go into the next round, with the reads that found one: without a chain of n
    loads there is none of more.  There are as many rounds as the longest chain has loads.
    """
    micros = F.unix_micros("end_time") - F.unix_micros("begin_time")
    key = lambda table: F.concat(F.col("day").cast("string"), F.lit(" "), table)
    known = (_runs(log).where((F.col("status") == SUCCESS) & F.col("begin_time").isNotNull() & (micros >= 0))
             .select("id", utc_date("begin_time").alias("day"), "work_table", "begin_time", "end_time", micros.alias("micros")))
    # ids are kept negative and the last load's first: then the larger list is the chain that counts
    alone = F.struct(F.col("micros").alias("total"), F.array(-F.col("id")).alias("ids"))
    load = F.struct("day", "work_table", "end_time", "micros").alias("load")
    loads = materialize(known.select("id", load, "begin_time", alone.alias("chain")), "load-chains")
    kind = loads.schema
    filled = loads.select("load.day", F.col("load.work_table").alias("table_name")).distinct()
    reads = (loads.select("id", "load", "begin_time", "load.day").join(inputs.withColumnRenamed("log_id", "id"), "id")
             .join(filled, ["day", "table_name"], "left_semi")
             .select(key("table_name").alias("key"), F.col("begin_time").alias("time"), F.lit(0).alias("turn"), "id", "load",
                     F.lit(None).cast(kind["chain"].dataType).alias("chain")))
    reads = materialize(reads, "chain-reads")
    parts = [loads.select("id", "load", "chain")]
    while not parts[-1].isEmpty():
        ends = parts[-1].select("id", "load.*", "chain").select(
            key("work_table").alias("key"), F.col("end_time").alias("time"), F.lit(1).alias("turn"), "id",
            F.lit(None).cast(kind["load"].dataType).alias("load"), "chain")
        found = (with_running(ends.unionByName(reads), "key", ["time", "turn", "id"], {"best": ("max", "chain")})
                 .where("turn = 0 and best is not null"))
        longer = F.struct((F.col("load.micros") + F.col("best.total")).alias("total"), F.concat(F.array(-F.col("id")), "best.ids").alias("ids"))
        parts.append(materialize(found.groupBy("id", "load").agg(F.max("best").alias("best")).select("id", "load", longer.alias("chain")), "load-chains"))
        reads = found.drop("best")
    slowest = reduce(DataFrame.unionByName, parts).groupBy("load.day", F.col("load.work_table").alias("table_name")).agg(F.max("chain").alias("c"))
    return slowest.select("day", "table_name", F.reverse(F.transform("c.ids", lambda i: -i)).alias("load_ids"),
                          (F.col("c.total") / 1_000_000).alias("total_seconds"))


def run_slowest_load_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "exec_log")
    return slowest_load_chain(log, script_inputs(log))


def run_input_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "exec_log")
    return input_freshness(log, script_inputs(log))


def run_concurrent_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return concurrent_runs(read_table(spark, base_dir, "exec_log"))
