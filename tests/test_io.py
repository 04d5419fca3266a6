"""Staging round trips: JSON envelopes, JSON Lines and CSV."""

import pytest
from pyspark.sql import functions as F

from casework import schemas
from casework.sources import delimited, envelope


def test_envelope_round_trip(spark, odd, work):
    from casework.sources.tables import RawTables
    raw = RawTables(spark, odd)
    docs = envelope.build_envelopes(raw.customer_records, raw.complaint_records, raw.staged_batches, chunk_rows=500)
    envelope.write_envelopes(docs, f"{work}/docs")
    customers, complaints, meta = envelope.read_envelopes(spark, f"{work}/docs")
    assert sorted(customers.drop("batch_id_doc", "position").collect()) == sorted(raw.customer_records.collect())
    assert sorted(complaints.drop("batch_id_doc", "position").collect()) == sorted(raw.complaint_records.collect())
    # Positions are 0..n-1 within each batch, in record_seq order.
    w = complaints.groupBy("batch_id_doc").agg(F.min("position"), F.max("position"), F.count("*")).collect()
    assert all(r[1] == 0 and r[2] == r[3] - 1 for r in w)
    totals = meta.groupBy("batch_id").agg(F.max("total_complaints").alias("t")).collect()
    actual = {r.batch_id: r["count"] for r in raw.complaint_records.groupBy("batch_id").count().collect()}
    assert {r.batch_id: r.t for r in totals} == {k: v for k, v in actual.items()}


def test_json_lines_round_trip(spark, odd, work):
    from casework.sources.tables import RawTables
    raw = RawTables(spark, odd)
    envelope.write_json_lines(raw.complaint_records, f"{work}/lines")
    back = envelope.read_json_lines(spark, f"{work}/lines", schemas.COMPLAINT_RECORDS)
    assert sorted(back.select(*schemas.COMPLAINT_RECORDS.fieldNames()).collect()) == sorted(raw.complaint_records.collect())


def test_csv_round_trip_keeps_blanks_and_nulls(spark, work):
    # Made-up records with awkward text: quotes, commas, newlines, padding, '' and NULL.
    rows = [(1, "b", "u1", "c1", "T", "High", 'say "hi", then\nleave', " 2024-01-01 ", "Open", 1, "Web", None),
            (2, "b", None, "", "", "", "", "", None, None, None, None),
            (3, "b", "u3", None, "  pad  ", "x", "back\\slash,\r\ncrlf", "1/2/2024", "Closed", 4, " Chat", None)]
    df = spark.createDataFrame(rows, schemas.COMPLAINT_RECORDS)
    assert delimited.write_table(df, f"{work}/t", "csv") == 3
    back = delimited.read_table(spark, f"{work}/t", schemas.COMPLAINT_RECORDS, "csv")
    assert sorted(back.collect()) == sorted(df.collect())


def test_unknown_format_is_refused_before_writing(spark, work):
    df = spark.range(3)
    with pytest.raises(ValueError):
        delimited.write_table(df, f"{work}/x", "xml")
    from casework.session import path_exists
    assert not path_exists(spark, f"{work}/x")


def test_written_tables_are_cut_into_short_files(spark, work, monkeypatch):
    monkeypatch.setattr(delimited, "FILE_ROWS", 10)
    df = spark.range(35).coalesce(1)
    assert delimited.write_table(df, f"{work}/t", "csv") == 35
    back = delimited.read_table(spark, f"{work}/t", df.schema, "csv")
    assert back.select(F.input_file_name()).distinct().count() == 4
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_files_are_compressed(spark, small, work):
    from casework.sources.tables import RawTables
    envelope.write_json_lines(RawTables(spark, small).complaint_records, f"{work}/lines")
    names = spark.read.text(f"{work}/lines").select(F.input_file_name().alias("n")).distinct().collect()
    assert names and all(r.n.endswith(".json.gz") for r in names)


def test_csv_files_may_be_compressed(spark, work):
    df = spark.createDataFrame([(1, "two\nlines"), (2, ""), (3, None)], "n int, t string")
    assert delimited.write_table(df, f"{work}/t", compression="gzip") == 3
    back = delimited.read_table(spark, f"{work}/t", df.schema)
    assert all(f.endswith(".csv.gz") for f in back.inputFiles()) and sorted(back.collect()) == sorted(df.collect())
