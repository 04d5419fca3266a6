"""Complaints drawn for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import draws


def weighted_sample(rows: DataFrame, group: str, weight: str, key: str, size: int, seed: int) -> DataFrame:
    """Up to ``size`` rows of each group with ``draw_number``, drawn one after another without replacement.

    At each draw a row's chance is in proportion to its weight; a weight that is
    NULL or below 1 counts as 1. Every row waits for a random time, on average
    the shorter the heavier it is, and the first ones are drawn. So one pass
    suffices, and each task sends on at most ``size`` rows of a group.
    """
    heavy = F.greatest(F.coalesce(F.col(weight).cast("double"), F.lit(1.0)), F.lit(1.0))
    waits = rows.withColumn("_wait", -F.log(draws.unit(seed, "review", F.col(key))) / heavy)
    first = Window.partitionBy(group).orderBy("_wait", key)
    return waits.withColumn("draw_number", F.row_number().over(first)).where(F.col("draw_number") <= size).drop("_wait")
