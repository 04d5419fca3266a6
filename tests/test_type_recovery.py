"""Complaint types learned from text, measured on complaints held out."""

from pyspark.sql import functions as F

from casework.jobs import prepare


def test_held_out_types_are_found(spark, odd):
    got = prepare.recover_complaint_types(spark, odd).cache()
    assert got.where("predicted_type is null or recovered_type is null").count() == 0
    assert got.count() == got.select("record_seq").distinct().count()
    known, held = got.where("known_type is not null").count(), got.where("held_out")
    assert known / 10 <= held.count() <= known / 3
    wrong = held.where("known_type != predicted_type").count()
    commonest = held.groupBy("known_type").count().agg(F.max("count")).first()[0]
    assert wrong <= (held.count() - commonest) / 4
    again = prepare.recover_complaint_types(spark, odd)
    assert again.exceptAll(got).count() == 0
