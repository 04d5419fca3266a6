"""The version of a record that was in force at a given moment.

Versions and moments of one key are cut into days. Inside a day a running
maximum finds the latest version so far; what earlier days leave behind is
carried over one row per day. No task has to hold the whole history of a key,
and of rows that share key and moment only one takes part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_in_force(facts: DataFrame, versions: DataFrame, key: str, at: str, seq: str, columns: dict[str, str]) -> DataFrame:
    """``facts`` with ``columns`` (version column -> new name) of the latest version not after the fact.

    Both sides have ``key`` and ``at``. Of versions with equal ``at`` the one
    with the larger ``seq`` is the later one. A fact older than every version
    of its key takes the earliest one. Facts with a NULL or unknown key keep
    their row, with the new columns NULL.
    """
    version = F.struct(F.col(at), F.col(seq), *[F.col(c).alias(f"_v_{c}") for c in columns])
    known = versions.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_at"), version.alias("_version"))
    moments = facts.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_at")).distinct()
    line = known.unionByName(moments, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))

    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (line.groupBy("_key", "_day").agg(F.max("_version").alias("_last"), F.min("_version").alias("_first"))
            .select("_key", "_day", F.max("_last").over(before).alias("_carried"),
                    F.min("_first").over(Window.partitionBy("_key")).alias("_earliest")))
    # Rows of the same moment are peers, so every version of that moment counts.
    so_far = Window.partitionBy("_key", "_day").orderBy("_at")
    in_force = (line.groupBy("_key", "_day", "_at").agg(F.max("_version").alias("_version"))
                .withColumn("_version", F.max("_version").over(so_far))
                .join(days, ["_key", "_day"])
                .select("_key", "_at", F.coalesce("_version", "_carried", "_earliest").alias("_version")))
    joined = facts.join(in_force, (facts[key] == F.col("_key")) & (facts[at] == F.col("_at")), "left")
    return joined.select(*[facts[c] for c in facts.columns], *[F.col(f"_version._v_{c}").alias(name) for c, name in columns.items()])
