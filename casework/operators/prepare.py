"""Filtering, first-record deduplication and orphan removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | list[str], order: str = "record_seq") -> DataFrame:
    """Keep the row with the smallest ``order`` per key; NULL keys are one key.

    Planned as a row_number() = 1 filter, which Spark executes with a partial
    group limit before the shuffle: each task forwards at most one row per
    key, so a key holding a large share of the rows is cut down map-side and
    never floods a single task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def complaint_complete(complaint_ts: Column | str = "complaint_ts") -> Column:
    """A complaint record is complete with both uuids and a parsed date."""
    ts = F.col(complaint_ts) if isinstance(complaint_ts, str) else complaint_ts
    return F.col("complaint_uuid").isNotNull() & F.col("customer_uuid").isNotNull() & ts.isNotNull()


def customer_complete() -> Column:
    return F.col("customer_uuid").isNotNull()
