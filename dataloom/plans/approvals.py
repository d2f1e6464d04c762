"""Approval-process reports: where each item instance stands and how it moves.

Items are instances of an approval item; events are their handling steps.
Item and stage definitions are small fixed catalogs.  The newest event per instance is an aggregate over the
events alone (combined map-side), computed before the join with the items, so
no join output is ranked.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.operators.relational import desc_nulls_first, newest_per_key, one_per_key, utc_date, utc_timestamp
from dataloom.operators.sequence import with_previous, with_running
from dataloom.session import scratch_path
from dataloom.sources.store import committed_versions, read_current, replace_table
from dataloom.sources.tables import read_table

# who stands as creator and modifier in audit columns
AUDITOR = "sjzt"
DEF_KEYS = ["process", "process_version", "item", "item_version"]
STAGE_KEYS = ["process", "process_version", "stage_no"]
EVENT_COLUMNS = ["event_id", "status", "status_name", "office", "handler", "handled_at", "comment"]


def newest_events(events: DataFrame) -> DataFrame:
    """Per instance, its latest event; a NULL time counts as latest, ties go to the larger event_id."""
    return newest_per_key(events, ["instance"], [*desc_nulls_first("handled_at"), F.col("event_id")],
                          payload=EVENT_COLUMNS)


def latest_status(items: DataFrame, events: DataFrame, item_defs: DataFrame, stages: DataFrame) -> DataFrame:
    """Each item instance with its newest event, item definition and stage."""
    defs = one_per_key(item_defs, *DEF_KEYS).select(*DEF_KEYS, "stage_no", "item_name")
    stage = one_per_key(stages, *STAGE_KEYS).select(*STAGE_KEYS, "stage_name")
    defined = (one_per_key(items, "instance")
               .join(defs, DEF_KEYS)
               .join(stage, STAGE_KEYS))
    return defined.join(newest_events(events), "instance", "left").select(
        "project", "instance", "department", "item", "item_name", "stage_no", "stage_name", *EVENT_COLUMNS)


def status_counts(latest: DataFrame) -> DataFrame:
    """How many instances currently sit in each stage and status (no event: NULL status)."""
    return latest.groupBy("stage_no", "stage_name", "status_name").agg(F.count(F.lit(1)).alias("instances"))


def _ordered_moves(events: DataFrame) -> DataFrame:
    """Each timed event with the status and time of its predecessor in the same instance.

    Events are range-partitioned on (instance, time, id), so an instance with a
    very long history is spread over several tasks instead of one.
    """
    timed = one_per_key(events.where(F.col("handled_at").isNotNull())
                        .select("event_id", "instance", "status_name", "handled_at"), "event_id")
    moves = with_previous(timed, "instance", ["handled_at", "event_id"], ["status_name", "handled_at"])
    return moves.select("instance", "status_name", "handled_at", F.col("prev_status_name").alias("prev_status"),
                        F.col("prev_handled_at").alias("prev_at"), (~F.col("has_prev")).alias("first"))


def status_transitions(events: DataFrame) -> DataFrame:
    """Counts of moves between handling statuses (the first event moves from NULL)."""
    moves = _ordered_moves(events)
    return moves.groupBy(F.col("prev_status").alias("from_status"), F.col("status_name").alias("to_status")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("instance").alias("instances"))


def status_dwell(events: DataFrame) -> DataFrame:
    """Hours items wait in each status before their next event."""
    moves = _ordered_moves(events).where(~F.col("first"))
    hours = (F.unix_micros("handled_at") - F.unix_micros("prev_at")) / F.lit(3_600_000_000.0)
    return moves.groupBy(F.col("prev_status").alias("status_name")).agg(
        F.count(F.lit(1)).alias("waits"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))


def handler_sessions(events: DataFrame, pause_hours: int = 8) -> DataFrame:
    """Working sessions of each handler: a longer pause than ``pause_hours`` between two events starts a new one.

    Sessions are found by sorting, not by arrival, so a late event can join two into one;
    a handler with very many events is spread over several tasks.
    """
    timed = one_per_key(events.where(F.col("handled_at").isNotNull()).select("event_id", "handler", "instance", "handled_at"), "event_id")
    order = ["handled_at", "event_id"]
    moves = with_previous(timed, "handler", order, ["handled_at"])
    paused = F.col("handled_at") > F.col("prev_handled_at") + F.make_dt_interval(hours=F.lit(pause_hours))
    starts = moves.withColumn("start", F.when(~F.col("has_prev") | paused, F.col("handled_at")))
    placed = with_running(starts, "handler", order, {"last_start": ("max", "start")})
    return placed.groupBy("handler", F.coalesce("start", "last_start").alias("session_start")).agg(
        F.max("handled_at").alias("session_end"), F.count("*").alias("events"), F.count_distinct("instance").alias("instances"))


VERSION_COLUMNS = ["instance", "project", "status", "status_name", "valid_from"]


def status_history(events: DataFrame, items: DataFrame, first_day: date, last_day: date,
                   stored: DataFrame | None = None) -> DataFrame:
    """The versions of each item's status, after loading the events of some days into what is ``stored``.

    Events with the same status in a row are one version; the newest has no ``valid_to``.
    Stored versions from ``first_day`` on are made anew from the events, so a day can be
    loaded again, and loading days one by one or all at once gives the same table.
    """
    start = utc_timestamp(f"{first_day} 00:00:00")
    end = utc_timestamp(f"{last_day + timedelta(days=1)} 00:00:00")
    known = None
    if stored is not None:
        # later days that are loaded already are made anew as well
        loaded = stored.agg(F.max(F.unix_micros("valid_from"))).first()[0]
        end = end if loaded is None else F.greatest(end, F.timestamp_micros(F.lit(loaded + 1)))
        known = stored.where(F.col("valid_from") < start).withColumn("valid_to", F.when(F.col("valid_to") < start, F.col("valid_to")))
    fresh = (one_per_key(events.where((F.col("handled_at") >= start) & (F.col("handled_at") < end))
                         .select("event_id", "instance", "status", "status_name", "handled_at"), "event_id")
             .join(one_per_key(items.select("instance", "project"), "instance"), "instance")
             .select(*VERSION_COLUMNS[:-1], F.col("handled_at").alias("valid_from"), "event_id", F.lit(None).cast("int").alias("version")))
    if known is not None:  # the open versions come first in their instances
        fresh = fresh.unionByName(known.where("valid_to is null").select(*VERSION_COLUMNS, F.lit("").alias("event_id"), "version"))
    moves = with_previous(fresh, "instance", ["valid_from", "event_id"], ["status"])
    starts = moves.where(F.col("version").isNotNull() | ~F.col("has_prev") | (F.col("prev_status") != F.col("status")))
    order = Window.partitionBy("instance").orderBy("valid_from", "event_id")
    version = F.coalesce(F.first("version").over(order), F.lit(1)) + F.row_number().over(order) - 1
    versions = starts.select(*VERSION_COLUMNS, version.cast("int").alias("number"), F.lead("valid_from").over(order).alias("valid_to"))
    versions = versions.withColumnRenamed("number", "version")
    if known is not None:
        versions = versions.unionByName(known.where("valid_to is not null").select(*versions.columns))
    created = utc_date("valid_from")
    return versions.select(
        "instance", "version", "project", "status", "status_name", "valid_from", "valid_to",
        F.sha2(F.concat_ws("|", "instance", "version"), 256).alias("row_id"), F.lit(AUDITOR).alias("creator_id"),
        created.alias("create_date"), F.lit(AUDITOR).alias("modifier_id"),
        F.coalesce(utc_date("valid_to"), created).alias("modify_date"), F.lit(0).alias("is_deleted"))


def load_status_history(events: DataFrame, items: DataFrame, root: str, first_day: date, last_day: date) -> DataFrame:
    """Load the events of some days into the stored history at ``root``, as one switch; returns the whole history."""
    spark = events.sparkSession
    stored = read_current(spark, root) if committed_versions(spark, root) else None
    return replace_table(status_history(events, items, first_day, last_day, stored), root)


def orphan_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """Events whose instance matches no item instance."""
    lost = events.join(items.select("instance"), "instance", "left_anti")
    return one_per_key(lost.select("event_id", "instance", "status_name", "handled_at"), "event_id")


def undefined_items(items: DataFrame, item_defs: DataFrame) -> DataFrame:
    """Item instances whose definition key matches no definition."""
    defs = item_defs.select(*DEF_KEYS).distinct()
    missing = items.join(defs, DEF_KEYS, "left_anti")
    return one_per_key(missing.select("instance", "project", *DEF_KEYS), "instance")


def _tables(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def run_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_status(*_tables(spark, base_dir, "approval_items", "approval_events", "item_defs",
                                  "approval_stages"))


def run_status_counts(spark, base_dir):
    return status_counts(run_latest_status(spark, base_dir))


def run_status_transitions(spark, base_dir):
    return status_transitions(read_table(spark, base_dir, "approval_events"))


def run_status_dwell(spark, base_dir):
    return status_dwell(read_table(spark, base_dir, "approval_events"))


def run_handler_sessions(spark, base_dir):
    return handler_sessions(read_table(spark, base_dir, "approval_events"))


def run_orphan_events(spark, base_dir):
    return orphan_events(*_tables(spark, base_dir, "approval_events", "approval_items"))


def run_undefined_items(spark, base_dir):
    return undefined_items(*_tables(spark, base_dir, "approval_items", "item_defs"))


def run_item_status_history(spark, base_dir):
    """A fresh history of all days with events."""
    items, events = _tables(spark, base_dir, "approval_items", "approval_events")
    first, last = events.agg(F.min(utc_date("handled_at")), F.max(utc_date("handled_at"))).first()
    if first is None:  # no event has a time: the history of any day is empty
        first = last = date(1970, 1, 1)
    return load_status_history(events, items, scratch_path(spark, "item-status-history"), first, last)
