"""View and report queries over the warehouse a load of the source leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.config import RunConfig
from casework.jobs.context import JobContext
from casework.operators.as_of import version_in_force
from casework.plans import reports, review, transform, trend_breaks


def complaint_analytics(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return JobContext(spark, source, cfg, text=False).analytics


def complaint_summary(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return JobContext(spark, source, cfg, text=False).summary


def complaint_analytics_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return JobContext(spark, source, cfg).analytics_ext


def complaint_summary_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return JobContext(spark, source, cfg, text=False).summary_ext


def resolved_by_region_severity(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.resolved_by_region_severity(JobContext(spark, source, cfg, text=False).analytics)


def top_types_by_customer_type(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.top_types_by_customer_type(JobContext(spark, source, cfg, text=False).analytics)


def daily_trend(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    return reports.daily_trend(ctx.summary, ctx.cfg)


def high_priority_backlog(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.high_priority_backlog(JobContext(spark, source, cfg, text=False).analytics)


def resolution_hours_quantiles(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.resolution_hours_quantiles(JobContext(spark, source, cfg, text=False).analytics)


def resolved_by_type(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.resolved_by_type(JobContext(spark, source, cfg, text=False).analytics_ext)


def satisfaction_by_region(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.satisfaction_by_region(JobContext(spark, source, cfg, text=False).analytics_ext)


def daily_trend_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    return reports.daily_trend_ext(ctx.summary_ext, ctx.cfg)


def analytics_preview(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.analytics_preview(JobContext(spark, source, cfg).analytics_ext)


def summary_by_day(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.summary_by_day(JobContext(spark, source, cfg, text=False).summary_ext)


def severity_counts(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.severity_counts(JobContext(spark, source, cfg, text=False).ext.complaints)


def sentiment_by_channel(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    kept = transform.ext_complaints(ctx.raw.complaint_records, ctx.sev, ctx.cfg).kept
    return reports.sentiment_by_channel(kept)


def customer_complaint_history(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    return reports.customer_complaint_history(ctx.core.customers, ctx.core.complaints,
                                              ctx.raw.severity_levels, ctx.raw.resolution_records)


def backlog_aging(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    return reports.backlog_aging(ctx.core.complaints, ctx.raw.severity_levels, ctx.raw.resolution_records, ctx.cfg)


def top_complaining_customers(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.top_complaining_customers(JobContext(spark, source, cfg, text=False).raw.complaint_records)


def approx_distinct_customers_daily(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.approx_distinct_customers_daily(JobContext(spark, source, cfg, text=False).raw.complaint_records)


def late_arrivals(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.late_arrivals(JobContext(spark, source, cfg, text=False).raw.complaint_records)


def batch_reconciliation(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    raw = JobContext(spark, source, cfg, text=False).raw
    return reports.batch_reconciliation(raw.staged_batches, raw.customer_records, raw.complaint_records)


def data_freshness(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.data_freshness(JobContext(spark, source, cfg, text=False).core.complaints)


def table_volumes(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    core = JobContext(spark, source, cfg, text=False).core
    return reports.table_volumes(core.customers, core.complaints)


def load_statistics(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    c = ctx.core
    return reports.load_statistics(c.customers, c.complaints, c.resolutions, ctx.raw.complaint_types)


def load_statistics_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    e = ctx.ext
    matched = ctx.raw.resolution_records.join(e.complaints.select("complaint_uuid"), "complaint_uuid", "left_semi")
    return reports.load_statistics_ext(e.customers, e.complaints, matched)


def reopened_complaints(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.reopened_complaints(JobContext(spark, source, cfg, text=False).raw.resolution_records)


def resolution_sla_breaches(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    return reports.resolution_sla_breaches(ctx.analytics, ctx.raw.severity_levels)


def customer_churn_risk(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    e = JobContext(spark, source, cfg, text=False).ext
    return reports.customer_churn_risk(e.complaints, e.customers)


def channel_response_times(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    kept = transform.ext_complaints(ctx.raw.complaint_records, ctx.sev, ctx.cfg).kept
    return reports.channel_response_times(kept, ctx.raw.resolution_records)


def daily_backlog_flow(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    return reports.daily_backlog_flow(ctx.core.complaints, ctx.raw.severity_levels, ctx.raw.resolution_records, ctx.cfg)


def customer_as_of_complaint(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Customer details as they stood when each complaint landed."""
    raw = JobContext(spark, source, cfg, text=False).raw
    details = {"record_seq": "customer_record_seq", **{c: c for c in ("age_group", "region", "customer_type", "gender")}}
    return version_in_force(raw.complaint_records.select("record_seq", "customer_uuid", "created_at"),
                            transform.demographics(raw.customer_records), "customer_uuid", "created_at", "record_seq", details).drop("created_at")


def complaint_review_sample(spark: SparkSession, source: str, cfg: RunConfig | None = None, size: int = 100) -> DataFrame:
    """Up to ``size`` stored complaints of every type for manual review, urgent ones with a higher chance."""
    ctx = JobContext(spark, source, cfg, text=False)
    complaints = ctx.ext.complaints.select("complaint_id", "complaint_uuid", "complaint_type", "urgency_score")
    return review.weighted_sample(complaints, "complaint_type", "urgency_score", "complaint_id", size, ctx.cfg.seed)


def complaint_trend_breaks(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    return trend_breaks.complaint_trend_breaks(ctx.core.complaints, ctx.raw.complaint_types, ctx.cfg)


def token_length_limits(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """For every document length in words: documents that fit and words that remain if texts are cut there."""
    return reports.length_limits(spark.read.parquet(f"{source.rstrip('/')}/documents.parquet"), "text")
