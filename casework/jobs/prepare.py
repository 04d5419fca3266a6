"""Record selection queries and the three transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.config import RunConfig
from casework.functions import dates
from casework.jobs.context import JobContext
from casework.operators.joins import salted_join
from casework.operators.prepare import complaint_complete, customer_complete, keep_first
from casework.plans import pipeline, transform, type_recovery
from casework.session import new_work_dir


def drop_incomplete(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Records kept by the core completeness rules, one row per kept record."""
    raw = JobContext(spark, source, cfg).raw
    comp = raw.complaint_records.where(complaint_complete(dates.parse_timestamp("complaint_date")))
    cust = raw.customer_records.where(customer_complete())
    return (cust.select(F.lit("customer").alias("kind"), "record_seq")
            .unionByName(comp.select(F.lit("complaint").alias("kind"), "record_seq")))


def removed_counts(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Side output of drop_incomplete: records removed per kind."""
    raw = JobContext(spark, source, cfg).raw
    comp = raw.complaint_records.agg(
        F.count_if(~complaint_complete(dates.parse_timestamp("complaint_date"))).alias("removed"))
    cust = raw.customer_records.agg(F.count_if(~customer_complete()).alias("removed"))
    return (cust.select(F.lit("customer").alias("kind"), "removed")
            .unionByName(comp.select(F.lit("complaint").alias("kind"), "removed")))


def dedup_keep_first(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """First record per natural uuid in input order, for both record tables."""
    raw = JobContext(spark, source, cfg).raw
    cust = keep_first(raw.customer_records.select("record_seq", "customer_uuid"), "customer_uuid")
    comp = keep_first(raw.complaint_records.select("record_seq", "complaint_uuid"), "complaint_uuid")
    return (cust.select(F.lit("customer").alias("kind"), "record_seq", F.col("customer_uuid").alias("uuid"))
            .unionByName(comp.select(F.lit("complaint").alias("kind"), "record_seq",
                                     F.col("complaint_uuid").alias("uuid"))))


def drop_orphans(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Complete complaints whose customer exists among complete customer records."""
    ctx = JobContext(spark, source, cfg)
    raw = ctx.raw
    comp = raw.complaint_records.where(complaint_complete(dates.parse_timestamp("complaint_date")))
    known = raw.customer_records.where(customer_complete()).select("customer_uuid").distinct()
    kept = salted_join(comp.select("record_seq", "customer_uuid"), known, "customer_uuid", "left_semi",
                       ctx.hot_customers, ctx.cfg.salt_buckets)
    return kept.select("record_seq", "customer_uuid")


def transform_core(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                   target: str | None = None) -> DataFrame:
    """Core-clean the records, write both transformed tables, the quality
    report and the row counts under ``target``; return the complaints."""
    ctx = JobContext(spark, source, cfg)
    target = target or new_work_dir(spark, "core-transform")
    pipeline.core_transform(ctx.raw, target, ctx.cfg)
    return spark.read.parquet(f"{target}/complaints").select(*transform.CORE_COMPLAINT_COLUMNS)


def transform_customers_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                            target: str | None = None) -> DataFrame:
    """Ext-clean customers (first record per uuid) and write them under ``target``."""
    ctx = JobContext(spark, source, cfg)
    target = target or new_work_dir(spark, "ext-transform")
    pipeline.ext_transform_customers(ctx.raw, target, ctx.cfg)
    return spark.read.parquet(f"{target}/customers").select(*transform.EXT_CUSTOMER_COLUMNS)


def transform_complaints_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                             target: str | None = None) -> DataFrame:
    """Ext-clean complaints: quarantine bad dates, keep the first record per
    uuid, impute hours; write them under ``target``."""
    ctx = JobContext(spark, source, cfg)
    target = target or new_work_dir(spark, "ext-transform")
    pipeline.ext_transform_complaints(ctx.raw, target, ctx.sev, ctx.cfg)
    return spark.read.parquet(f"{target}/complaints").select(*transform.EXT_COMPLAINT_COLUMNS)


def recover_complaint_types(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                            target: str | None = None) -> DataFrame:
    """A type for every transformed complaint: its own if it is a listed one, else one learned from text.

    The model and the share of held-out complaints that it gets right are
    saved in ``target``, for later batches.
    """
    ctx = JobContext(spark, source, cfg)
    target = target or new_work_dir(spark, "complaint-types")
    rows = type_recovery.with_known_type(ctx.core_complaints, ctx.raw.complaint_types, ctx.cfg.seed)
    rows.select("record_seq", "complaint_text", "known_type", "held_out").write.parquet(f"{target}/complaints")
    rows = spark.read.parquet(f"{target}/complaints")
    known = rows.where("known_type is not null and not held_out")
    if known.isEmpty():
        raise ValueError("no complaint has a listed type to learn from")
    model = type_recovery.learn(known)
    model.write().save(f"{target}/model")
    out = model.transform(rows).select("record_seq", "known_type", "predicted_type",
                                       F.coalesce("known_type", "predicted_type").alias("recovered_type"), "held_out")
    (out.where("held_out").agg(F.count("*").alias("held_out"), F.avg((F.col("known_type") == F.col("predicted_type")).cast("int")).alias("share_right"))
     .write.parquet(f"{target}/accuracy"))
    return out
