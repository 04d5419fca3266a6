"""Streaming queries, run to completion over the files present now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.config import RunConfig
from casework.jobs.context import JobContext
from casework.plans import transform
from casework.session import new_work_dir
from casework.streaming import ingest


def stream_complaint_ingest(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                            work: str | None = None, files_per_trigger: int | None = None,
                            path: str | None = None) -> DataFrame:
    """Stream complaint records into the complaints table; return the table."""
    ctx = JobContext(spark, source, cfg)
    work = work or new_work_dir(spark, "stream-ingest")
    stream = ingest.record_stream(spark, path or f"{source.rstrip('/')}/complaint_records*.parquet", files_per_trigger)
    customers = transform.core_customers(ctx.raw.customer_records)
    q = ingest.start_complaint_ingest(spark, stream, customers, ctx.sev, ctx.cfg, f"{work}/complaints",
                                      f"{work}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/complaints").select(
        "record_seq", "complaint_uuid", "customer_uuid", "severity", "complaint_date")


def stream_daily_counts(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                        work: str | None = None, files_per_trigger: int | None = None,
                        path: str | None = None) -> DataFrame:
    """Stream complaint records into running per-day, per-severity counts."""
    ctx = JobContext(spark, source, cfg)
    work = work or new_work_dir(spark, "stream-counts")
    stream = ingest.record_stream(spark, path or f"{source.rstrip('/')}/complaint_records*.parquet", files_per_trigger)
    q = ingest.start_daily_counts(spark, stream, ctx.sev, f"{work}/counts", f"{work}/_checkpoint")
    q.awaitTermination()
    return ingest.latest_counts(spark, f"{work}/counts")
