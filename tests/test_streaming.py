"""Streaming ingest: any micro-batch split and restarts give the batch result."""

from pyspark.sql import functions as F

from casework import schemas
from casework.jobs import prepare, streams


def split_records(spark, source, folder, parts, only=None):
    """Write the complaint records as ``parts`` files in record_seq order
    (only the file numbers in ``only``, when given)."""
    recs = spark.read.schema(schemas.COMPLAINT_RECORDS).parquet(f"{source}/complaint_records.parquet")
    bounds = recs.agg(F.min("record_seq"), F.max("record_seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        if only is not None and i not in only:
            continue
        lo = bounds[0] + i * step
        recs.where((F.col("record_seq") >= lo) & (F.col("record_seq") < lo + step)).coalesce(1).write.parquet(
            f"{folder}/part{i:03d}")
    return f"{folder}/part*"


def test_ingest_equals_first_record_per_uuid(spark, small, work):
    path = split_records(spark, small, f"{work}/in", 4)
    streamed = streams.stream_complaint_ingest(spark, small, work=f"{work}/s", path=path)
    batch = prepare.transform_core(spark, small)
    first = batch.groupBy("complaint_uuid").agg(F.min("record_seq").alias("record_seq"))
    expected = batch.join(first, ["complaint_uuid", "record_seq"]).select(*streamed.columns)
    assert sorted(streamed.collect()) == sorted(expected.collect())


def test_ingest_restart_resumes_without_loss_or_doubling(spark, small, work):
    whole = split_records(spark, small, f"{work}/in", 4)
    once = streams.stream_complaint_ingest(spark, small, work=f"{work}/a", path=whole).collect()
    # Stop after the first two files have arrived, then resume from the checkpoint.
    live = split_records(spark, small, f"{work}/live", 4, only={0, 1})
    streams.stream_complaint_ingest(spark, small, work=f"{work}/b", path=live)
    split_records(spark, small, f"{work}/live", 4, only={2, 3})
    resumed = streams.stream_complaint_ingest(spark, small, work=f"{work}/b", path=live)
    assert sorted(resumed.collect()) == sorted(once)


def test_daily_counts_equal_batch_counts(spark, small, work):
    path = split_records(spark, small, f"{work}/in", 3)
    counts = streams.stream_daily_counts(spark, small, work=f"{work}/c", path=path)
    from casework.jobs.fields import classified
    from casework.jobs.context import JobContext
    from casework.functions import dates
    ctx = JobContext(spark, small)
    day = ctx.raw.complaint_records.select("record_seq", F.to_date(dates.parse_timestamp("complaint_date")).alias("d"))
    expected = (classified(ctx).join(day, "record_seq").where(F.col("d").isNotNull())
                .groupBy(F.col("d").alias("complaint_day"), "severity").agg(F.count("*").alias("complaints")))
    assert sorted(counts.collect()) == sorted(expected.collect())


def test_later_records_never_replace_stored_ones(spark, small, work):
    """Even a smaller record_seq stays out if its uuid came with an earlier micro-batch."""
    recs = spark.read.schema(schemas.COMPLAINT_RECORDS).parquet(f"{small}/complaint_records.parquet")
    streams.stream_complaint_ingest(spark, small, work=f"{work}/s", path=split_records(spark, small, f"{work}/in", 1))
    before = spark.read.parquet(f"{work}/s/complaints").drop("epoch")
    once = before.collect()
    recs.withColumn("record_seq", -F.col("record_seq") - 1).coalesce(1).write.parquet(f"{work}/in/part001")
    streams.stream_complaint_ingest(spark, small, work=f"{work}/s", path=f"{work}/in/part*")
    assert sorted(map(repr, spark.read.parquet(f"{work}/s/complaints").drop("epoch").collect())) == sorted(map(repr, once))


def test_small_files_share_a_micro_batch(spark, small, work):
    path = split_records(spark, small, f"{work}/in", 3)
    streams.stream_complaint_ingest(spark, small, work=f"{work}/s", path=path)
    streams.stream_daily_counts(spark, small, work=f"{work}/c", path=path)
    for table in ("s/complaints", "c/counts"):
        assert spark.read.parquet(f"{work}/{table}").select("epoch").distinct().count() == 1
