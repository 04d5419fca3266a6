"""The stored daily summary after every batch, against a plain replay of the batches."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casework.jobs import warehouse
from casework.jobs.context import JobContext
from casework.plans import load, transform, views


def replay(spark, source):
    """Batch by batch: which record stands for each complaint, and the days touched with their values."""
    ctx = JobContext(spark, source)
    customers = load.storable_customers(transform.ext_customers(ctx.raw.customer_records, ctx.cfg)).withColumn("customer_id", F.lit(0))
    valid = load.checked_complaints(ctx.raw.complaint_records, customers, ctx.sev, ctx.cfg).where("reason is null")
    hours = {r.complaint_uuid: float(r._hours) for r in views.first_resolution_hours(ctx.raw.resolution_records).collect()}
    first, records = {}, defaultdict(list)
    for r in ctx.raw.complaint_records.select("batch_id", "record_seq").collect():
        first[r.batch_id] = min(r.record_seq, first.get(r.batch_id, r.record_seq))
    for r in valid.select("batch_id", "record_seq", "complaint_uuid", F.to_date("complaint_ts").alias("day"), "severity", "status", "urgency_score").collect():
        records[r.batch_id].append(r)
    stored, out = {}, {}
    for batch in sorted(first, key=first.get):
        touched, before = set(), dict(stored)
        for r in sorted(records[batch], key=lambda r: r.record_seq):
            if r.complaint_uuid not in stored or r.record_seq > stored[r.complaint_uuid].record_seq:
                stored[r.complaint_uuid] = r
        for uuid, r in stored.items():
            if before.get(uuid) != r:
                touched |= {r.day} | ({before[uuid].day} if uuid in before else set())
        for day in touched:
            own = [r for r in stored.values() if r.day == day]
            known = [hours[r.complaint_uuid] for r in own if r.complaint_uuid in hours]
            scores = [float(r.urgency_score) for r in own if r.urgency_score is not None]
            out[batch, day] = (len(own), *(sum(r.severity == s for r in own) for s in ("Critical", "High", "Medium", "Low")), sum(r.status == "Resolved" for r in own),
                               sum(known) / len(known) if known else None, sum(scores) / len(scores) if scores else None)
    return out


def values(df):
    return {(r[0], r[1]): tuple(r[2:]) for r in df.collect()}


def near(row):
    """For comparison with rows in which NULL is -1."""
    return pytest.approx(plain(row), rel=1e-9)


def plain(row):
    return tuple(-1 if v is None else v for v in row)


def check(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert plain(got[key]) == near(row), key


def test_every_batch_equals_a_replay(spark, odd):
    check(values(warehouse.summary_updates_by_batch(spark, odd)), replay(spark, odd))


def test_loads_in_portions_continue_the_stored_summary(spark, small, work):
    want = replay(spark, small)
    records = JobContext(spark, small).raw.complaint_records
    firsts = [r.batch_id for r in records.groupBy("batch_id").agg(F.min("record_seq").alias("s")).orderBy("s").collect()]
    half = firsts[:max(1, len(firsts) // 2)]
    got = values(warehouse.summary_updates_by_batch(spark, small, target=work, records=records.where(F.col("batch_id").isin(half))))
    got |= values(warehouse.summary_updates_by_batch(spark, small, target=work, records=records.where(~F.col("batch_id").isin(half))))
    check(got, want)
    assert warehouse.summary_updates_by_batch(spark, small, target=work, records=records).count() == 0
    # The summary equals the one computed anew from all stored complaints.
    kept = spark.table("complaint_summary_ext").orderBy("complaint_day").collect()
    warehouse.apply_complaint_updates(spark, small)
    anew = spark.table("complaint_summary_ext").orderBy("complaint_day").collect()
    assert [r[0] for r in kept] == [r[0] for r in anew]
    for a, b in zip(kept, anew):
        assert plain(a[1:]) == near(b[1:])
