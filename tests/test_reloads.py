"""Loads in parts, after stops and with changed lookups lose nothing."""

import pytest
from pyspark.sql import functions as F

from casework.jobs import warehouse
from casework.jobs.context import JobContext
from casework.operators import quality
from casework.sources.tables import RawTables
from casework.sources.warehouse import CORE_TABLES, Warehouse

TABLES = ("complaint_records", "customer_records", "resolution_records", "staged_batches", "severity_levels", "complaint_types")


def copy_tables(spark, source: str, target: str, keep: dict) -> str:
    """The source's tables, some of them with only the rows that ``keep`` lets through."""
    for name in TABLES:
        df = getattr(RawTables(spark, source), name)
        (df.where(keep[name]) if name in keep else df).write.parquet(f"{target}/{name}.parquet")
    return target


def stored_resolutions(wh: Warehouse) -> list:
    return sorted(r[0] for r in wh.read("complaint_resolutions").where("resolution_seq > 0").select("resolution_seq").collect())


@pytest.fixture(scope="module")
def all_at_once(spark, small):
    from casework.session import new_work_dir
    wh, _ = warehouse.load_core_into(spark, small, new_work_dir(spark, "test"))
    return stored_resolutions(wh)


def test_resolutions_after_a_load_in_halves(spark, small, work, all_at_once):
    middle = RawTables(spark, small).complaint_records.agg(F.expr("percentile(record_seq, 0.5)")).first()[0]
    half = copy_tables(spark, small, f"{work}/half", {"complaint_records": F.col("record_seq") <= middle, "resolution_records": F.col("resolution_seq") % 2 == 0})
    warehouse.load_core_into(spark, half, f"{work}/wh")
    # Placeholders must not take the place of resolutions that come later.
    assert warehouse.sample_resolutions(spark, half, root=f"{work}/wh").count() == 100
    wh, _ = warehouse.load_core_into(spark, small, f"{work}/wh")
    assert stored_resolutions(wh) == all_at_once


def test_load_stopped_before_resolutions_completes(spark, small, work, all_at_once, monkeypatch):
    append = Warehouse.append

    def stop(self, name, df):
        if name == "complaint_resolutions":
            raise RuntimeError("stopped")
        append(self, name, df)

    monkeypatch.setattr(Warehouse, "append", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.load_core_into(spark, small, work)
    monkeypatch.undo()
    wh, counts = warehouse.load_core_into(spark, small, work)
    assert counts.complaints_inserted == 0
    assert stored_resolutions(wh) == all_at_once


def test_merging_in_two_calls_equals_one(spark, small, work):
    whole = warehouse.merge_customer_updates(spark, small, target=f"{work}/whole").collect()
    middle = RawTables(spark, small).customer_records.agg(F.expr("percentile(record_seq, 0.5)")).first()[0]
    for n, part in enumerate((F.col("record_seq") <= middle, F.col("record_seq") > middle)):
        source = copy_tables(spark, small, f"{work}/part{n}", {"customer_records": part})
        merged = warehouse.merge_customer_updates(spark, source, target=f"{work}/merged")
    assert sorted(merged.collect()) == sorted(whole)


def test_all_complaint_types_count_as_known(spark):
    types = spark.range(1500).select(F.format_string("Type %d", "id").alias("type_name"))
    complaints = types.select(F.lit("High").alias("severity"), F.col("type_name").alias("complaint_type"), F.lit(None).cast("timestamp_ntz").alias("complaint_date"))
    complaints = complaints.unionByName(complaints.limit(2).withColumn("complaint_type", F.lit("Other"))).unionByName(complaints.limit(1).withColumn("complaint_type", F.lit(None)))
    customers = spark.createDataFrame([("18-25", "North")], "age_group string, region string")
    found = {r[0]: r[1] for r in quality.domain_violations(customers, complaints, ["High"], types, F.lit("2026-01-01").cast("timestamp_ntz")).collect()}
    assert found["invalid_types"] == 3 and found["invalid_severities"] == 0


def test_orphan_sample_begins_with_null(spark):
    customers = spark.createDataFrame([("a",)], "customer_uuid string")
    complaints = spark.createDataFrame([(None,), ("a",), *((f"x{n:02}",) for n in range(20))], "customer_uuid string")
    row = quality.orphan_report(complaints, customers).first()
    assert row.orphaned_customers == 21
    assert row["sample"] == [None, *(f"x{n:02}" for n in range(9))]


def test_append_to_tables_with_rows(spark, small, work):
    warehouse.append_table(spark, small, root=work)
    for r in warehouse.append_table(spark, small, root=work).collect():
        assert r.rows_before == r.rows_appended > 0
        assert r.rows_after == r.rows_before + r.rows_appended
    assert Warehouse(spark, work, CORE_TABLES).read("customers").count() > 0


def test_reports_store_no_texts(spark, small):
    loads = JobContext(spark, small, text=False)
    assert loads.core.complaints.where("complaint_text <> ''").count() == 0
    assert loads.ext.complaints.where("complaint_text <> ''").count() == 0
