"""Dense surrogate keys without funnelling rows through one task.

Rows are cut into value ranges of the ordering column. Each range is counted,
the counts (one small row per range) are turned into starting offsets, and a
row_number inside each range adds the rest. Ids are therefore gapless,
follow the ordering column, and are the same on every rerun.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import COMPRESSION, new_work_dir


def store_with_ids(df: DataFrame, order: str, id_col: str, start: int = 0, last: Column | None = None) -> DataFrame:
    """Store ``df`` sorted by ``order`` (unique, non-NULL) and add ``id_col`` = start + rank.

    The rows are shuffled once, for the sort. Every file then holds a range of
    the order, so an id is the number of rows in earlier files plus the row's
    place in its own: reading the result again sorts and shuffles nothing.
    Rows for which ``last`` is true come after all others.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "numbered")
    keys = [F.lit(False) if last is None else last, F.col(order)]
    df.where(F.col(order).isNotNull()).sort(*(keys if last is not None else keys[1:])).write.parquet(path, compression=COMPRESSION)
    rows = spark.read.schema(df.schema).parquet(path).withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    # One row per file.
    files = (rows.groupBy("_file").agg(F.min(F.struct(*(k.alias(f"k{i}") for i, k in enumerate(keys)))).alias("_least"), F.count(F.lit(1)).alias("_n"))
             .orderBy("_least").select("_file", "_n").collect())
    before = [start, *accumulate((f["_n"] for f in files), initial=start)][1:]
    offsets = spark.createDataFrame([(f["_file"], n) for f, n in zip(files, before)], "_file string, _before long")
    return (rows.join(F.broadcast(offsets), "_file")
            .withColumn(id_col, F.col("_before") + F.col("_row") + 1).drop("_file", "_row", "_before"))


def assign_dense_ids(df: DataFrame, order: str, id_col: str, start: int = 0,
                     bucket_rows: int = 1 << 21) -> DataFrame:
    """Add ``id_col`` = start + rank of ``order`` (unique, non-NULL, integral).

    Pass a materialised ``df`` (checkpointed or read from storage): it is
    scanned for the bounds, for range counts and for the ids.
    """
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not bounds["n"]:
        return df.withColumn(id_col, F.lit(None).cast("long")).limit(0)
    lo, hi, n = int(bounds["lo"]), int(bounds["hi"]), int(bounds["n"])
    ranges = max(1, -(-n // bucket_rows))
    width = (hi - lo) // ranges + 1
    rng = F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long")
    with_rng = df.withColumn("_rng", rng)
    # One row per range; at most ``ranges`` rows, a size fixed above.
    offsets = (
        with_rng.groupBy("_rng").agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_off", F.sum("_cnt").over(Window.orderBy("_rng")) - F.col("_cnt"))
        .select("_rng", "_off")
    )
    w = Window.partitionBy("_rng").orderBy(F.col(order))
    return (
        with_rng.join(F.broadcast(offsets), "_rng")
        .withColumn(id_col, (F.lit(start) + F.col("_off") + F.row_number().over(w)).cast("long"))
        .drop("_rng", "_off")
    )


def assign_dense_ids_by(df: DataFrame, order: list[str], id_col: str, start: int = 0,
                        partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + rank of the row in the order of ``order``
    (columns whose combination is unique), for any column types.

    Rows are range-partitioned on ``order`` and written once so the partition
    of every row is fixed; each partition is counted (one small row per
    partition), the counts become starting offsets, and a row_number inside
    each partition adds the rest.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    offsets = (
        ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_off", F.sum("_cnt").over(Window.orderBy("_part")) - F.col("_cnt"))
        .select("_part", "_off")
    )
    w = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start) + F.col("_off") + F.row_number().over(w)).cast("long"))
        .drop("_part", "_off")
    )
