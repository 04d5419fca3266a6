"""Staging writers: JSON envelopes per batch and CSV (or JSON) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.config import RunConfig
from casework.jobs.context import JobContext
from casework.session import new_work_dir
from casework.sources import delimited, envelope


def write_json_envelope(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                        target: str | None = None, chunk_rows: int = 10_000) -> DataFrame:
    """Write every staged batch as JSON envelopes (and as JSON Lines) and
    report the records written per batch, counted from the written files."""
    raw = JobContext(spark, source, cfg).raw
    target = target or new_work_dir(spark, "envelopes")
    docs = envelope.build_envelopes(raw.customer_records, raw.complaint_records, raw.staged_batches, chunk_rows)
    envelope.write_envelopes(docs, f"{target}/documents")
    envelope.write_json_lines(raw.customer_records, f"{target}/lines/customers")
    envelope.write_json_lines(raw.complaint_records, f"{target}/lines/complaints")
    meta = spark.read.schema(envelope.ENVELOPE).options(**envelope.JSON_OPTIONS).json(f"{target}/documents")
    return (meta.groupBy(F.col("metadata.batch_id").alias("batch_id"))
            .agg(F.sum(F.size("customers")).cast("long").alias("customers_written"),
                 F.sum(F.size("complaints")).cast("long").alias("complaints_written"))
            .orderBy("batch_id"))


def write_csv_tables(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                     target: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write both record tables as headered CSV (or JSON), overwriting."""
    if fmt not in delimited.FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {delimited.FORMATS}")
    raw = JobContext(spark, source, cfg).raw
    target = target or new_work_dir(spark, "tables")
    rows = [(name, delimited.write_table(getattr(raw, name), f"{target}/{name}", fmt))
            for name in ("customer_records", "complaint_records")]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
