"""Imported and active users at three grains, repeated for each day of a week.

Inputs (all DataFrames, any source):

* ``memberships`` -- one row per person per work record: ``person_id``,
  ``person_deleted``, ``company``, ``project``, ``project_deleted``;
* ``people``      -- ``person_id``, ``person_deleted`` (the register behind the
  overall imported count, which does honour deletes);
* ``exams``       -- ``person_id``, ``exam_deleted``;
* ``training``    -- ``person_id``.

Imported users are distinct persons of a group (deletes ignored, except in the
overall row).  Active users are distinct persons with an exam (deleted or not)
plus distinct persons with training who also have a live exam and whose person
and project are live -- someone counted both ways counts twice.  Nothing ties
activity to a date, so every day of the report carries the same numbers.

Exams and training are first reduced to one flag row per person (map-side
combined), so the join with the memberships never multiplies rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.operators.distinct import approx_distinct

GRAINS = (("project", ["company", "project"]), ("company", ["company"]), ("overall", []))
OUT_COLUMNS = ["stat_date", "grain", "company", "project", "imported_users", "active_users", "row_id"]


def _person_flags(memberships: DataFrame, exams: DataFrame, training: DataFrame) -> DataFrame:
    exam_flags = exams.groupBy("person_id").agg(F.max(~F.col("exam_deleted")).alias("live_exam"))
    trained = training.select("person_id").distinct().withColumn("trained", F.lit(True))
    rows = (memberships.join(exam_flags, "person_id", "left").join(trained, "person_id", "left"))
    active_train = (F.coalesce(F.col("trained"), F.lit(False)) & F.coalesce(F.col("live_exam"), F.lit(False))
                    & ~F.col("person_deleted") & ~F.col("project_deleted"))
    return rows.select("person_id", "company", "project",
                       F.when(F.col("live_exam").isNotNull(), F.col("person_id")).alias("examinee"),
                       F.when(active_train, F.col("person_id")).alias("trainee"))


def _text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def _approx_report_counts(rows: DataFrame, people: DataFrame) -> DataFrame:
    """All three grains in one sketch pass, keyed by one string per group (NULL parts as empty text)."""
    expanded = _grain_rows(rows)
    expanded = expanded.withColumn("gkey", F.concat_ws("|", "grain", _text("company"), _text("project")))
    counts = approx_distinct(expanded, ["gkey"],
                                         {"imported_users": "person_id", "e": "examinee", "t": "trainee"})
    live = approx_distinct(people.where(~F.col("person_deleted")).withColumn("gkey", F.lit("overall||")),
                                       ["gkey"], {"live_users": "person_id"})
    bits = F.split("gkey", r"\|", -1)

    def number(i: int) -> F.Column:
        return F.when(bits[i] != "", bits[i].cast("bigint"))

    return (counts.join(live, "gkey", "left")
            .select(bits[0].alias("grain"), number(1).alias("company"), number(2).alias("project"),
                    F.when(bits[0] == "overall", F.coalesce("live_users", F.lit(0)))
                    .otherwise(F.col("imported_users")).alias("imported_users"),
                    (F.col("e") + F.col("t")).alias("active_users")))


def _grain_rows(rows: DataFrame) -> DataFrame:
    """Each membership row once per grain, keyed by (grain, company, project) with NULLs above the grain."""
    grains = F.array(*[F.struct(F.lit(g).alias("grain"),
                                (F.col("company") if "company" in k else F.lit(None)).cast("bigint").alias("company"),
                                (F.col("project") if "project" in k else F.lit(None)).cast("bigint").alias("project"))
                       for g, k in GRAINS])
    return rows.select(F.explode(grains).alias("g"), "person_id", "examinee", "trainee").select(
        "g.grain", "g.company", "g.project", "person_id", "examinee", "trainee")


def _exact_report_counts(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Exact distinct counts for all grains in two aggregations: first one row per
    (group, person) with its exam and training flags, then counts per group.  The
    first is spread by person, so even the overall group is split across tasks."""
    keys = ["grain", "company", "project"]
    per_person = _grain_rows(rows).groupBy(*keys, "person_id").agg(
        F.max(F.col("examinee").isNotNull()).alias("examined"),
        F.max(F.col("trainee").isNotNull()).alias("trained"))
    counts = per_person.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("imported_users"),
        (F.count_if("examined") + F.count_if("trained")).alias("active_users"))
    # the overall row counts live persons of the register instead (a one-row aggregate)
    live = (people.where(~F.col("person_deleted")).select("person_id").distinct()
            .agg(F.count(F.lit(1)).alias("live_users")).withColumn("grain", F.lit("overall")))
    return (counts.join(live, "grain", "left")
            .withColumn("imported_users", F.when(F.col("grain") == "overall", F.coalesce("live_users", F.lit(0)))
                        .otherwise(F.col("imported_users")))
            .drop("live_users"))


def _report(memberships, people, exams, training, as_of: date, days: int, counts) -> DataFrame:
    rows = _person_flags(memberships, exams, training)
    groups = counts(rows, people).select(
        "grain", "company", "project", F.col("imported_users").cast("bigint").alias("imported_users"),
        F.col("active_users").cast("bigint").alias("active_users"))
    # the report repeats each group for the ``days`` days ending at as_of: a fixed-size date list
    dates = [as_of - timedelta(days=i) for i in range(days)]
    out = groups.withColumn("stat_date", F.explode(F.array(*[F.lit(d) for d in dates])))
    row_id = F.sha2(F.concat_ws("|", F.col("stat_date").cast("string"), "grain",
                                F.coalesce(F.col("company").cast("string"), F.lit("")),
                                F.coalesce(F.col("project").cast("string"), F.lit(""))), 256)
    return out.withColumn("row_id", row_id).select(*OUT_COLUMNS)


def activity_report(memberships: DataFrame, people: DataFrame, exams: DataFrame, training: DataFrame,
                    as_of: date = date(2024, 1, 30), days: int = 7) -> DataFrame:
    """Exact imported and active user counts per (company, project), company and overall, per day."""
    return _report(memberships, people, exams, training, as_of, days, _exact_report_counts)


def activity_report_approx(memberships: DataFrame, people: DataFrame, exams: DataFrame, training: DataFrame,
                           as_of: date = date(2024, 1, 30), days: int = 7) -> DataFrame:
    """As ``activity_report`` with HyperLogLog distinct counts (exact for small groups)."""
    return _report(memberships, people, exams, training, as_of, days, _approx_report_counts)
