"""Small fixed lookups, broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_LOOKUP_ROWS = 10_000
MAX_BROADCAST_LOOKUP_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (file sizes for a scan), if any."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_LOOKUP_ROWS,
                      max_bytes: int = MAX_BROADCAST_LOOKUP_BYTES) -> DataFrame:
    """Broadcast a lookup after proving it is small.

    The size estimate of a file scan is the size of its files, so a lookup
    read from storage is checked without running a job; without an estimate
    the rows are counted (at most ``max_rows`` + 1 are read). Larger inputs
    are returned unhinted so the planner shuffles them instead.
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    if size is None and df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
