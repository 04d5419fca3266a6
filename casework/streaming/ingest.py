"""Streaming ingest of complaint records.

Both jobs read record files as a stream with the declared schema and write
through ``foreachBatch`` into a table partitioned by micro-batch id. A
micro-batch replayed after a failure rewrites exactly its own partition, so
the output is exactly-once and a restart from the checkpoint resumes where
the last committed micro-batch ended. What earlier micro-batches brought is
known from Spark's state store alone; their output is never read.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework import schemas
from casework.config import RunConfig
from casework.functions import dates, text
from casework.functions.rules import SeverityRules, classify_into
from casework.operators.prepare import complaint_complete
from casework.plans import transform
from casework.session import shared_dir

EPOCH = "epoch"
MICRO_BATCH_BYTES = 1 << 30


def record_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Complaint record files under ``path`` (a folder or a glob) as a stream.

    A micro-batch takes ``files_per_trigger`` files or, by default, up to
    ``MICRO_BATCH_BYTES`` of data: each one costs a pass over the state, so their
    number should follow the amount of data, not the number of files.
    """
    reader = spark.readStream.schema(schemas.COMPLAINT_RECORDS)
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(path)
    return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(path)


def _write_epoch(df: DataFrame, sink: str, epoch_id: int) -> None:
    (df.withColumn(EPOCH, F.lit(epoch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(sink))


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_places(stream: DataFrame, customers: DataFrame) -> DataFrame:
    """For every complaint uuid of the micro-batch, where its first record lies.

    The state keeps a number, a time and a file name per uuid, no texts. The
    first record is the one with the smallest record_seq of the earliest
    micro-batch; it is new if that micro-batch is also the latest.
    """
    complete = stream.where(complaint_complete(dates.parse_timestamp("complaint_date")))
    known = customers.select("customer_uuid").distinct()
    places = complete.select("complaint_uuid", "customer_uuid", F.struct(F.current_timestamp().alias("at"), "record_seq", F.col("_metadata.file_path").alias("file")).alias("place"))
    return (places.join(known, "customer_uuid", "left_semi").groupBy("complaint_uuid")
            .agg(F.min("place").alias("first"), F.max("place.at").alias("latest")))


def start_complaint_ingest(spark: SparkSession, stream: DataFrame, customers: DataFrame, sev: SeverityRules,
                           cfg: RunConfig, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append transform_core complaints, first record per uuid, to ``sink``.

    ``stream`` comes from ``record_stream``; ``customers`` are the kept customer
    records used for the orphan check. A uuid stored by an earlier micro-batch
    is never replaced. Only the files of the micro-batch are read again, to
    clean and store its new complaints.
    """
    shared_dir(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        new = batch.where("first.at = latest").select("first.record_seq", "first.file").checkpoint()
        files = [unquote(r.file) for r in new.select("file").distinct().collect()]
        if files:
            records = batch.sparkSession.read.schema(schemas.COMPLAINT_RECORDS).parquet(*files).join(new.select("record_seq"), "record_seq", "left_semi")
            _write_epoch(transform.enrich_core_complaints(records, sev, cfg).select(*transform.core_projection()), sink, epoch_id)

    writer = first_places(stream, customers).writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


COUNT_SCHEMA = schemas.struct(("complaint_day", schemas.DATE), ("severity", schemas.S),
                              ("complaints", schemas.L), (EPOCH, schemas.L))


def daily_counts(stream: DataFrame, sev: SeverityRules) -> DataFrame:
    """Running counts per (complaint day, re-derived severity).

    No watermark: a late record updates its own day however late it is; the
    state holds one small row per (day, severity).
    """
    ts = dates.parse_timestamp("complaint_date")
    days = stream.select(F.to_date(ts).alias("complaint_day"), F.col("severity").alias("_stated"),
                         text.clean_text("complaint_text").alias("_clean"))
    days = classify_into(days, sev, "_clean", "_stated", "severity")
    return (days.where(F.col("complaint_day").isNotNull())
            .groupBy("complaint_day", "severity").agg(F.count(F.lit(1)).alias("complaints")))


def start_daily_counts(spark: SparkSession, stream: DataFrame, sev: SeverityRules, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated counts to ``sink`` (update mode)."""

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, sink, epoch_id)

    writer = (daily_counts(stream, sev).writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count per key across all written micro-batches."""
    df = spark.read.schema(COUNT_SCHEMA).parquet(sink)
    return (df.groupBy("complaint_day", "severity")
            .agg(F.max_by("complaints", EPOCH).alias("complaints"))
            .orderBy("complaint_day", "severity"))
