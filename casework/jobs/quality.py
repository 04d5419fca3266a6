"""Data-quality queries over the raw and transformed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.config import RunConfig
from casework.functions import dates
from casework.jobs.context import JobContext
from casework.jobs.fields import classified
from casework.operators import quality
from casework.operators.joins import salted_join
from casework.operators.lookups import checked_broadcast
from casework.operators.prepare import complaint_complete
from casework.plans import load, reports, transform
from casework.session import new_work_dir

NON_CONTENT = ("record_seq", "batch_id", "created_at")


def null_profile(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    raw = JobContext(spark, source, cfg).raw
    return quality.null_profile(raw.customer_records, "customer_records").unionByName(
        quality.null_profile(raw.complaint_records, "complaint_records"))


def duplicate_keys(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    raw = JobContext(spark, source, cfg).raw
    return quality.duplicate_keys(raw.customer_records, "customer_uuid", "customer_records").unionByName(
        quality.duplicate_keys(raw.complaint_records, "complaint_uuid", "complaint_records"))


def duplicate_rows(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    raw = JobContext(spark, source, cfg).raw
    out = None
    for name in ("customer_records", "complaint_records"):
        df = getattr(raw, name)
        part = quality.duplicate_rows(df, [c for c in df.columns if c not in NON_CONTENT], name)
        out = part if out is None else out.unionByName(part)
    return out


def domain_violations(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg)
    return quality.domain_violations(ctx.core_customers, ctx.core_complaints, ctx.sev.names(), ctx.raw.complaint_types,
                                     dates.ts_literal(ctx.cfg.as_of))


def orphan_report(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg)
    customers = transform.ext_customers(ctx.raw.customer_records, ctx.cfg)
    complaints = transform.ext_complaints(ctx.raw.complaint_records, ctx.sev, ctx.cfg).kept
    return quality.orphan_report(complaints, customers)


def severity_drift(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return reports.severity_drift(classified(JobContext(spark, source, cfg)))


def quarantine_rejects(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                       target: str | None = None) -> DataFrame:
    """Every raw record the core jobs reject, with the first reason that applies.

    Complaint reasons in order: null_key, bad_date, missing_date, orphan,
    unknown_severity, unknown_type, duplicate. Customer reasons: null_key,
    duplicate. Together with the loaded rows this covers every record once.
    """
    ctx = JobContext(spark, source, cfg)
    raw = ctx.raw
    known = raw.customer_records.where(F.col("customer_uuid").isNotNull()).select("customer_uuid").distinct() \
        .withColumn("_known", F.lit(True))
    # Texts are cleaned and classified once, for the load and for the reasons.
    c = load.materialize(transform.enrich_core_complaints(raw.complaint_records, ctx.sev, ctx.cfg).select(
        "record_seq", "complaint_uuid", "customer_uuid", "complaint_type", F.col("severity_derived").alias("severity"),
        F.lit("").alias("complaint_text"), F.col("complaint_ts").alias("complaint_date"),
        F.col("complaint_date").isNull().alias("_dateless"), "created_at"))
    core = load.plan_core_load(ctx.core_customers, c.where(complaint_complete("complaint_date")), raw.severity_levels,
                               raw.complaint_types, raw.resolution_records, ctx.cfg, hot_customers=ctx.hot_customers)
    c = c.drop("complaint_text", "created_at")
    c = salted_join(c, known, "customer_uuid", "left", ctx.hot_customers, ctx.cfg.salt_buckets)
    types = ctx.raw.complaint_types.select(F.col("type_name").alias("complaint_type")).distinct().withColumn("_typed", F.lit(True))
    c = c.join(checked_broadcast(types), "complaint_type", "left")
    loaded_c = core.new_complaints.select("record_seq").withColumn("_loaded", F.lit(True))
    c = c.join(loaded_c, "record_seq", "left")
    reason = (
        F.when(F.col("complaint_uuid").isNull() | F.col("customer_uuid").isNull(), "null_key")
        .when(F.col("_dateless"), "missing_date")
        .when(F.col("complaint_date").isNull(), "bad_date")
        .when(F.col("_known").isNull(), "orphan")
        .when(~F.coalesce(F.col("severity").isin(*ctx.sev.names()), F.lit(False)), "unknown_severity")
        .when(F.col("_typed").isNull(), "unknown_type")
        .when(F.col("_loaded").isNull(), "duplicate")
    )
    comp = c.select(F.lit("complaint").alias("kind"), "record_seq", reason.alias("reason"))
    loaded_k = core.new_customers.select("record_seq").withColumn("_loaded", F.lit(True))
    k = raw.customer_records.select("record_seq", "customer_uuid").join(loaded_k, "record_seq", "left")
    cust = k.select(F.lit("customer").alias("kind"), "record_seq",
                    F.when(F.col("customer_uuid").isNull(), "null_key").when(F.col("_loaded").isNull(), "duplicate")
                    .alias("reason"))
    out = cust.unionByName(comp).where(F.col("reason").isNotNull())
    target = target or new_work_dir(spark, "quarantine")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
