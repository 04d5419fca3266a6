"""Choosing rows by their numbers gives what shuffling them gives."""

import pytest
from pyspark.sql import functions as F

from casework.operators.numbered import choose, keep_first_in_place, well_numbered
from casework.operators.prepare import keep_first


@pytest.mark.parametrize("first", [0, -70_000, (1 << 60) - 5])
def test_chosen_rows_are_ranked_in_order(spark, first):
    df = spark.range(first, first + 100_000, 1, 7).withColumnRenamed("id", "seq")
    wanted = [n for n in range(first, first + 100_000) if n % 3 == 0 or n % 1000 < 17]
    rows = choose(df, df.where("pmod(seq, 3) = 0 or pmod(seq, 1000) < 17").repartition(5), "seq", "k", start=10)
    assert rows.columns == ["seq", "k"]
    assert [tuple(r) for r in rows.orderBy("seq").collect()] == list(zip(wanted, range(11, 11 + len(wanted))))


def test_first_rows_are_kept_without_shuffling_the_others(spark, work):
    spark.range(0, 5000, 1, 3).select((F.col("id") * 7 % 5000).alias("record_seq"), F.when(F.col("id") % 11 > 0, F.col("id") % 900).alias("key"),
                                      F.lit("a long text").alias("text")).write.parquet(work)
    df = spark.read.parquet(work)
    rows = keep_first_in_place(df, "key")
    assert sorted(rows.collect()) == sorted(keep_first(df, "key").collect())
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("numbers", [[1, 2, 2], [1, None, 3], [n << 15 for n in range(20_000)]], ids=["repeated", "missing", "far apart"])
def test_other_numbers_are_told_apart(spark, numbers):
    df = spark.createDataFrame([(n, str(i % 2)) for i, n in enumerate(numbers)], "record_seq long, key string")
    assert not well_numbered(df, "record_seq")
    assert keep_first_in_place(df, "key").count() == 2


def test_orphans_are_removed_without_shuffling_texts(spark, small):
    from casework.jobs.context import JobContext
    from casework.plans import transform
    from casework.sources.tables import read_raw

    ctx = JobContext(spark, small)
    records = read_raw(spark, small, "complaint_records")
    rows = transform.core_complaints_in_place(records, ctx.core_customers, ctx.sev, ctx.cfg, ctx.hot_customers)
    want = transform.core_complaints(records, ctx.core_customers, ctx.sev, ctx.cfg, ctx.hot_customers)
    assert sorted(rows.collect()) == sorted(want.collect())
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
