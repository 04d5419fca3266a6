"""Exact duplicates, found by successive refinement.

Texts can only be equal if their lengths are, then if their beginnings are,
and only what is left after both steps is hashed in full. The keys that occur
more than once reach the full hash as a filter of fixed size, so no text is
shuffled to find them.

Null texts count as empty. Of equal texts the row with the largest id stays; a
row without id stays only if none of its copies has one. Marks go by id, so rows
that share text and id are marked alike; dropping leaves one of them. Other columns pass unchanged; the
result's own columns replace those of the same names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.hashing import key_filter, unused_names

PREFIX_CHARS = 128
REPEATED_BITS = 1 << 26  # 8 MiB


def _is_set(bitmap: Column, place: Column) -> Column:
    """Bit ``place`` of a 4 KiB bitmap; false where there is none."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with keep_id (id of the row that stays), group_size and kept."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    length, start, bucket, bitmap, repeats, full, same = unused_names(docs, "_length", "_start", "_bucket", "_bitmap", "_repeats", "_full", "_same")
    rows = (docs.drop("keep_id", "group_size", "kept")
            .withColumn(length, F.length(text))
            .withColumn(start, F.xxhash64(F.length(text), F.substring(text, 1, PREFIX_CHARS))))
    keys = rows.groupBy(length, start).agg(F.count("*").alias("n"))
    same_length = keys.groupBy(length).agg(F.sum("n").alias("n")).where("n > 1").select(length)
    repeated = keys.where("n > 1").join(same_length, length, "left_semi")
    bits = key_filter(repeated, start, REPEATED_BITS)
    place = F.pmod(start, F.lit(REPEATED_BITS))
    rows = (rows.withColumn(bucket, F.floor(place / 32768) + 1)
            .join(F.broadcast(bits.withColumnRenamed("bucket", bucket).withColumnRenamed("bitmap", bitmap)), bucket, "left")
            .withColumn(repeats, _is_set(F.col(bitmap), place % 32768))
            .drop(bucket, bitmap, start, length))
    # Rows whose beginning occurs once have no copies and pass by the join.
    single = rows.where(~F.col(repeats)).withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}).drop(repeats)
    hashed = rows.where(F.col(repeats)).withColumn(full, F.sha2(text, 256)).drop(repeats)
    groups = (hashed.groupBy(full).agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").withColumnRenamed(full, same))
    # A left join, so that the rows of a very large group can be split over tasks.
    marked = hashed.join(groups, F.col(full) == F.col(same), "left")
    marked = (marked.withColumn("keep_id", F.when(F.col(same).isNull(), F.col(id_col)).otherwise(F.col("keep_id")))
              .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
              .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
              .drop(full, same))
    return single.unionByName(marked)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each different text."""
    kept = mark_copies(docs, id_col, text_col).where("kept")
    # Only texts that have copies are grouped again.
    full, = unused_names(docs, "_full")
    copied = kept.where("group_size > 1").withColumn(full, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).dropDuplicates([full])
    return kept.where("group_size = 1").select(*docs.columns).unionByName(copied.select(*docs.columns))
