"""Analytic views over the warehouse tables.

Each view is a DataFrame function; ``register_views`` also publishes them as
temporary views so that ad hoc Spark SQL can query them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.config import RunConfig
from casework.functions import dates
from casework.operators.joins import salted_join
from casework.operators.lookups import checked_broadcast

RESOLUTION_FIELDS = ["resolution_seq", "complaint_uuid", "resolution_status", "resolution_date",
                     "resolution_time_hours", "customer_satisfaction_score"]


def resolution_rows(resolution_records: DataFrame) -> DataFrame:
    return resolution_records.select(
        "resolution_seq", "complaint_uuid", "resolution_status", "resolution_date",
        F.col("resolution_time_hours").cast("double").alias("resolution_time_hours"),
        "customer_satisfaction_score")


def complaint_analytics(complaints: DataFrame, customers: DataFrame, complaint_types: DataFrame,
                        severity_levels: DataFrame, resolution_records: DataFrame,
                        cfg: RunConfig, hot_ids: list | None = None) -> DataFrame:
    """Each loaded core complaint with its customer, type, severity and every
    matching resolution row (one row with NULL resolution fields if none)."""
    c = complaints.select("complaint_id", "complaint_uuid", "customer_id", "type_id", "severity_id",
                          "complaint_date")
    cust = customers.select("customer_id", "customer_uuid", "age_group", "region", "customer_type", "gender")
    # Customers come last, so that their many fields aren't shuffled again to find resolutions.
    r = resolution_rows(resolution_records).drop("customer_satisfaction_score")
    j = c.join(r, "complaint_uuid", "left")
    j = salted_join(j, cust, "customer_id", "inner", hot_ids, cfg.salt_buckets, spread_by="complaint_id")
    types = checked_broadcast(complaint_types.select("type_id", F.col("type_name").alias("complaint_type"),
                                                     F.col("category").alias("complaint_category")))
    sev = checked_broadcast(severity_levels.select("severity_id", "severity_name", "severity_level"))
    j = j.join(types, "type_id").join(sev, "severity_id")
    return j.select(
        "complaint_id", "resolution_seq", "complaint_uuid", "customer_uuid", "age_group", "region",
        "customer_type", "gender", "complaint_type", "complaint_category", "severity_name",
        F.col("severity_level").cast("int").alias("severity_level"), "complaint_date", "resolution_status",
        "resolution_date", "resolution_time_hours",
        dates.hours_between("complaint_date", "resolution_date").alias("actual_resolution_hours"),
    )


def complaint_summary(analytics: DataFrame) -> DataFrame:
    """Analytic rows by day, region, category and severity; newest day first."""
    return (
        analytics.groupBy(F.to_date("complaint_date").alias("complaint_day"), "region",
                          "complaint_category", "severity_name")
        .agg(F.count(F.lit(1)).alias("complaint_count"),
             F.avg("resolution_time_hours").alias("avg_resolution_hours"))
        .orderBy(F.col("complaint_day").desc(), "region", "complaint_category", "severity_name")
    )


EXT_ANALYTICS_COLUMNS = [
    "complaint_uuid", "complaint_id", "resolution_seq", "customer_uuid", "full_name", "email",
    "customer_type", "customer_segment", "region", "age_group", "gender", "complaint_type",
    "complaint_text", "severity", "severity_level", "priority", "urgency_score", "status", "channel",
    "sentiment", "complaint_date", "complaint_day_of_week", "complaint_month", "is_weekend",
    "resolution_time_hours", "resolution_status", "resolution_date", "customer_satisfaction_score",
    "days_since_complaint",
]


def complaint_analytics_ext(complaints: DataFrame, customers: DataFrame, severity_levels: DataFrame,
                            resolution_records: DataFrame, cfg: RunConfig,
                            hot_ids: list | None = None) -> DataFrame:
    """Wide ext complaint rows with customer, severity level and resolutions."""
    c = complaints.select("complaint_id", "complaint_uuid", "customer_id", "complaint_type", "complaint_text",
                          "severity", "priority", "urgency_score", "status", "channel", "sentiment",
                          "complaint_date", "complaint_day_of_week", "complaint_month", "is_weekend")
    cust = customers.select("customer_id", "customer_uuid", "full_name", "email", "customer_type",
                            "customer_segment", "region", "age_group", "gender")
    # Customers come last here too.
    j = c.join(resolution_rows(resolution_records), "complaint_uuid", "left")
    j = salted_join(j, cust, "customer_id", "inner", hot_ids, cfg.salt_buckets, spread_by="complaint_id")
    sev = checked_broadcast(severity_levels.select(F.col("severity_name").alias("severity"),
                                                   F.col("severity_level").cast("int").alias("severity_level")))
    j = j.join(sev, "severity", "left")
    as_of_day = F.to_date(dates.ts_literal(cfg.as_of))
    j = j.withColumn("days_since_complaint", F.datediff(as_of_day, F.col("complaint_date")))
    return j.select(*EXT_ANALYTICS_COLUMNS)


def first_of_analytics_ext(complaints: DataFrame, customers: DataFrame, severity_levels: DataFrame,
                           resolution_records: DataFrame, cfg: RunConfig, k: int = 10) -> DataFrame:
    """The ext analytic rows of the ``k`` stored complaints with the smallest ids.

    Every stored complaint has its customer, and so at least one row: the view's
    first ``k`` rows by id are among these. Other rows are not shuffled to join them.
    """
    first = complaints.orderBy("complaint_id").limit(k)

    def theirs(rows: DataFrame, key: str) -> DataFrame:
        return rows.join(F.broadcast(first.select(key).distinct()), key, "left_semi")

    return complaint_analytics_ext(first, theirs(customers, "customer_id"), severity_levels,
                                   theirs(resolution_records, "complaint_uuid"), cfg)


def first_resolution_hours(resolution_records: DataFrame) -> DataFrame:
    """Per complaint_uuid, the hours of the earliest resolution row that has hours."""
    return (
        resolution_records.where(F.col("resolution_time_hours").isNotNull())
        .groupBy("complaint_uuid")
        .agg(F.min_by(F.col("resolution_time_hours").cast("double"), F.col("resolution_seq")).alias("_hours"))
    )


def complaint_summary_ext(complaints: DataFrame, resolution_records: DataFrame) -> DataFrame:
    """Ext complaints by day: severity counts, resolved count, mean hours, urgency."""
    c = complaints.join(first_resolution_hours(resolution_records), "complaint_uuid", "left")
    sev = F.col("severity")
    return (
        c.groupBy(F.col("complaint_date").alias("complaint_day"))
        .agg(F.count(F.lit(1)).alias("total_complaints"),
             F.count_if(sev == "Critical").alias("critical_complaints"),
             F.count_if(sev == "High").alias("high_complaints"),
             F.count_if(sev == "Medium").alias("medium_complaints"),
             F.count_if(sev == "Low").alias("low_complaints"),
             F.count_if(F.col("status") == "Resolved").alias("resolved_complaints"),
             F.avg("_hours").alias("avg_resolution_hours"),
             F.avg(F.col("urgency_score").cast("double")).alias("avg_urgency_score"))
        .orderBy(F.col("complaint_day").desc())
    )


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Publish DataFrames as temporary views for Spark SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
