"""Loads from staged files, updates in portions and reports over stored warehouses."""

import json

import pytest
from pyspark.sql import functions as F

from casework.jobs import warehouse
from casework.operators.as_of import version_in_force
from casework.sources import envelope
from casework.sources.tables import RawTables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_updates_in_any_portions_give_one_table(spark, odd, work):
    records = RawTables(spark, odd).complaint_records
    whole = warehouse.apply_complaint_updates(spark, odd, target=f"{work}/whole")
    late, early = records.where("record_seq % 3 = 0"), records.where("record_seq % 3 != 0")
    first = warehouse.apply_complaint_updates(spark, odd, target=f"{work}/parts", records=late)
    ids = warehouse.VersionedTable(spark, f"{work}/parts/complaints").read().select("complaint_uuid", "complaint_id")
    for portion in (early, late):
        parts = warehouse.apply_complaint_updates(spark, odd, target=f"{work}/parts", records=portion)
    assert 0 < first.count() < parts.count() and rows(parts) == rows(whole)
    after = warehouse.VersionedTable(spark, f"{work}/parts/complaints").read()
    assert ids.exceptAll(after.select("complaint_uuid", "complaint_id").join(ids, "complaint_uuid", "left_semi")).count() == 0
    assert after.select("complaint_id").distinct().count() == after.count()
    assert spark.table("complaint_summary_ext").agg(F.sum("total_complaints")).first()[0] == after.count()


def test_empty_batch_has_an_empty_document(spark, small):
    raw = RawTables(spark, small)
    batch = raw.staged_batches.first().batch_id
    docs = envelope.build_envelopes(raw.customer_records.where(F.col("batch_id") != batch),
                                    raw.complaint_records.where(F.col("batch_id") != batch), raw.staged_batches)
    got = docs.where(F.col("batch_id") == batch).collect()
    assert len(got) == 1 and got[0].customers == got[0].complaints == [] and got[0].metadata.total_complaints == 0


def test_version_in_force(spark):
    versions = spark.createDataFrame([("a", "2024-01-05 10:00:00", 1, "x"), ("a", "2024-01-05 10:00:00", 2, "y"), ("a", "2024-03-01 00:00:00", 3, "z"), (None, "2024-01-01 00:00:00", 4, "n")],
                                     "k string, t string, seq int, v string").withColumn("t", F.to_timestamp_ntz("t"))
    facts = spark.createDataFrame([(1, "a", "2023-01-01 00:00:00"), (2, "a", "2024-01-05 10:00:00"), (3, "a", "2024-02-01 00:00:00"), (4, "a", "2024-03-01 00:00:01"),
                                   (5, None, "2024-03-01 00:00:00"), (6, "b", "2024-03-01 00:00:00"), (6, "b", "2024-03-01 00:00:00"), (7, "a", None)],
                                  "id int, k string, t string").withColumn("t", F.to_timestamp_ntz("t"))
    got = sorted((r.id, r.v) for r in version_in_force(facts, versions, "k", "t", "seq", {"v": "v"}).collect() if r.id != 6)
    # Before every version: the earliest, of equal ones that with the smaller number.
    assert got[:4] == [(1, "x"), (2, "y"), (3, "y"), (4, "z")] and got[4:] == [(5, None), (7, None)]
