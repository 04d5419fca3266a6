"""The ext daily summary, kept current as batches of complaint records land.

A day is stored as sums and counts, which take additions and retractions: a
complaint that a later record replaces is taken off its old day and added to
its new one. So a load reads the new records, the stored complaints they
replace and the days they touch, never all complaints of a day.

Any number of batches is applied at once. What each of them changes follows
from running maxima per complaint (which record stands after each batch) and
running sums per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = ("critical", "high", "medium", "low")
COUNTS = ("total", *SEVERITIES, "resolved", "with_hours", "with_urgency")
SUMS = {"hours": "decimal(38,2)", "urgency": "decimal(38,2)"}
STORED, REPLACED = -1, "_before"


def measures() -> dict[str, Column]:
    """What one stored complaint adds to its day."""
    one = F.lit(1).cast("long")
    return {
        "total": one,
        **{s: (F.col("severity") == s.capitalize()).cast("long") for s in SEVERITIES},
        "resolved": (F.col("status") == "Resolved").cast("long"),
        "with_hours": F.col("resolution_hours").isNotNull().cast("long"),
        "with_urgency": F.col("urgency_score").isNotNull().cast("long"),
        "hours": F.coalesce(F.col("resolution_hours"), F.lit(0)).cast(SUMS["hours"]),
        "urgency": F.coalesce(F.col("urgency_score"), F.lit(0)).cast(SUMS["urgency"]),
    }


def versions(valid: DataFrame, hours: DataFrame, batches: DataFrame) -> DataFrame:
    """The last valid record of every complaint in every batch, with its measures.

    ``valid``: storable records with batch_id; ``hours``: (complaint_uuid,
    resolution_hours); ``batches``: (batch_id, number) in landing order.
    """
    fields = ("severity", "status", "urgency_score", "complaint_day")
    last = (valid.withColumn("complaint_day", F.to_date("complaint_ts")).groupBy("complaint_uuid", "batch_id")
            .agg(F.max(F.struct("record_seq", *fields)).alias("r")).select("complaint_uuid", "batch_id", "r.*"))
    known = last.join(hours, "complaint_uuid", "left").join(batches, "batch_id")
    return known.select("complaint_uuid", "record_seq", "complaint_day", "number", *(c.alias(n) for n, c in measures().items()))


def apply_batches(new: DataFrame, stored: DataFrame | None, days: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(stored complaints afterwards, touched days after each batch).

    ``stored`` and ``days`` are what an earlier call left: complaints with their
    measures, and the sums per day.
    """
    values = [*COUNTS, *SUMS]
    rows = new if stored is None else new.unionByName(
        stored.join(new.select("complaint_uuid").distinct(), "complaint_uuid", "left_semi").withColumn("number", F.lit(STORED).cast("long")))
    earlier = Window.partitionBy("complaint_uuid").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    state = F.struct("record_seq", "complaint_day", *values)
    steps = rows.withColumn(REPLACED, F.max(state).over(earlier)).where(F.col(f"{REPLACED}.record_seq").isNull() | (F.col("record_seq") > F.col(f"{REPLACED}.record_seq"))).where(F.col("number") > STORED)

    added = steps.select("number", "complaint_day", *values)
    taken = steps.where(F.col(REPLACED).isNotNull()).select("number", f"{REPLACED}.complaint_day", *((-F.col(f"{REPLACED}.{v}")).alias(v) for v in values))
    changes = added.unionByName(taken).groupBy("number", "complaint_day").agg(*(F.sum(v).alias(v) for v in values))
    if days is not None:
        base = days.join(changes.select("complaint_day").distinct(), "complaint_day", "left_semi")
        changes = changes.unionByName(base.select(F.lit(STORED).cast("long").alias("number"), "complaint_day", *values))
    so_far = Window.partitionBy("complaint_day").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    touched = changes.select("number", "complaint_day", *(F.sum(v).over(so_far).cast(SUMS.get(v, "long")).alias(v) for v in values)).where(F.col("number") > STORED)

    latest = steps.groupBy("complaint_uuid").agg(F.max(state).alias("s")).select("complaint_uuid", "s.*")
    if stored is not None:
        latest = stored.join(latest.select("complaint_uuid"), "complaint_uuid", "left_anti").unionByName(latest)
    return latest, touched


def days_after(touched: DataFrame, days: DataFrame | None) -> DataFrame:
    """The sums of every day once all batches are applied; days left without complaints stay, with zeros."""
    values = [*COUNTS, *SUMS]
    latest = touched.groupBy("complaint_day").agg(F.max_by(F.struct(*values), "number").alias("s")).select("complaint_day", "s.*")
    return latest if days is None else days.join(latest.select("complaint_day"), "complaint_day", "left_anti").unionByName(latest)


def summary(sums: DataFrame, *keys: str) -> DataFrame:
    """The published columns of complaint_summary_ext from stored sums."""
    def mean(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))

    return sums.select(*keys, "complaint_day", *(F.col(c).alias(f"{c}_complaints") for c in ("total", *SEVERITIES, "resolved")),
                       mean("hours", "with_hours").alias("avg_resolution_hours"), mean("urgency", "with_urgency").alias("avg_urgency_score"))
