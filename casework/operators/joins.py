"""Joins of a skewed fact table to a dimension keyed by the join key.

One customer may own a large share of all complaints. A plain shuffle join
sends every row of that key to one task. Here the hot keys are found first
with a partially aggregated count (each task ships one row per key), then the
fact rows of a hot key are spread over ``buckets`` salts while the dimension
rows of that key alone are copied once per salt. Cold keys keep a single
salt, so the dimension grows only by the copies of the hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(facts: DataFrame, key: str, fraction: float) -> list:
    """Keys that may hold at least ``fraction`` of the non-NULL fact rows.

    One pass of Spark's frequent-items sketch: every key above the share is
    returned (no misses), a few below it may be too, which only means a cold
    key is salted. The sketch keeps at most 1 / fraction counters, so the
    list is small by construction.
    """
    named = facts.select(key).where(F.col(key).isNotNull())
    row = named.stat.freqItems([key], support=fraction).first()
    return sorted(row[0] or []) if row else []


def salted_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                hot: list | None = None, buckets: int = 32, spread_by: str = "record_seq") -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key`` with the ``hot`` keys split across tasks.

    ``how`` is inner, left, left_semi or left_anti. ``dim`` must hold each
    key at most once for inner and left joins to keep the fact row count.
    ``spread_by`` is a fact column that spreads the rows of a hot key. With
    no hot keys this is a plain join, which adaptive execution still splits
    if a skewed partition shows up at run time.
    """
    if not hot or buckets <= 1:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(list(hot))
    salted_facts = facts.withColumn(
        SALT, F.when(is_hot, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))).otherwise(F.lit(0)).cast("int"))
    salted_dim = dim.withColumn(
        SALT, F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))))
    return salted_facts.join(salted_dim, [key, SALT], how).drop(SALT)
