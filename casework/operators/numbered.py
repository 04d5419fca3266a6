"""Choosing and numbering wide rows where they are, by their sequence numbers.

Rows with long texts are dear to shuffle. If every row has a number of its own,
the chosen ones can be named by their numbers alone: one bit each, in bitmaps of
``SPAN`` numbers that every task gets. A row is then kept, and its rank among the
chosen ones found, without moving it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.prepare import keep_first
from casework.session import COMPRESSION, new_work_dir

SPAN = 1 << 15      # numbers in one of Spark's bitmaps
MOST = 1 << 14      # bitmaps sent to every task, of 4 kB each


def _span(number: str) -> Column:
    return F.shiftright(F.col(number).cast("long"), 15)


def _place(number: str) -> Column:
    return F.col(number).cast("long").bitwiseAND(F.lit(SPAN - 1))


def well_numbered(df: DataFrame, number: str) -> bool:
    """Whether every row has a number of its own, and they lie close enough together for bitmaps."""
    spans = df.groupBy(_span(number).alias("_span")).agg(F.count(F.lit(1)).alias("n"), F.bitmap_count(F.bitmap_construct_agg(_place(number))).alias("different"))
    found = spans.agg(F.count(F.lit(1)).alias("spans"), F.count_if(F.expr("_span is null or n > different")).alias("faulty")).first()
    return found["spans"] <= MOST and not found["faulty"]


def choose(df: DataFrame, numbers: DataFrame, number: str, id_col: str | None = None, start: int = 0) -> DataFrame:
    """The rows of ``df`` whose number is in ``numbers``; ``id_col`` = start + rank among these.

    Only for rows that are ``well_numbered``. ``numbers`` is evaluated once, now.
    """
    path = new_work_dir(df.sparkSession, "numbers")
    numbers.groupBy(_span(number).alias("_span")).agg(F.bitmap_construct_agg(_place(number)).alias("_bits")).write.parquet(path, compression=COMPRESSION)
    chosen = df.sparkSession.read.schema("_span long, _bits binary").parquet(path)
    # One row per bitmap, at most MOST.
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    chosen = chosen.withColumn("_before", F.coalesce(F.sum(F.bitmap_count("_bits")).over(earlier), F.lit(0)))
    byte, bit = F.shiftright(_place(number), 3).cast("int"), _place(number).bitwiseAND(F.lit(7)).cast("int")
    rows = df.withColumn("_of", _span(number)).join(F.broadcast(chosen), F.col("_of") == F.col("_span"))
    rows = rows.withColumn("_byte", F.conv(F.hex(F.substring("_bits", byte + 1, F.lit(1))), 16, 10).cast("int")).where(F.getbit("_byte", bit) == 1)
    if id_col:
        upto = F.col("_byte").bitwiseAND(F.expr(f"shiftleft(2, cast({number} & 7 as int)) - 1"))
        rows = rows.withColumn(id_col, F.lit(start) + F.col("_before") + F.bitmap_count(F.substring("_bits", F.lit(1), byte)) + F.bit_count(upto))
    return rows.drop("_of", "_span", "_bits", "_before", "_byte")


def keep_first_in_place(df: DataFrame, key: str, order: str = "record_seq") -> DataFrame:
    """``keep_first`` for wide rows read from storage: only keys and numbers are shuffled, if the numbers allow it."""
    if not well_numbered(df, order):
        return keep_first(df, key, order)
    return choose(df, keep_first(df.select(key, order), key, order), order)
