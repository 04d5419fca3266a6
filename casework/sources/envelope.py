"""JSON envelopes: documents of {customers: [...], complaints: [...], metadata}.

A staged batch may be far larger than one document should be, so a batch is
written as a set of documents, each holding at most ``chunk_rows`` records
per array: records are grouped by a range of record_seq (unique, so a range
of width ``chunk_rows`` can never hold more). Each document's metadata
carries the batch totals and the offset of its first record, so reading
restores every record's position in its batch. A batch without records is one
empty document. The same records can also be
written as JSON Lines, one record per line.

Files are compressed, and short enough that one task can read each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework import schemas

METADATA = schemas.struct(
    ("batch_id", schemas.S), ("generated_at", schemas.TS), ("total_customers", schemas.L),
    ("total_complaints", schemas.L), ("generator_version", schemas.S), ("chunk", schemas.L),
    ("customers_offset", schemas.L), ("complaints_offset", schemas.L),
)

ENVELOPE = T.StructType([
    T.StructField("customers", T.ArrayType(schemas.CUSTOMER_RECORDS)),
    T.StructField("complaints", T.ArrayType(schemas.COMPLAINT_RECORDS)),
    T.StructField("metadata", METADATA),
])

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


FILE_DOCUMENTS = 20
FILE_RECORDS = 200_000


def _chunk(chunk_rows: int) -> Column:
    return F.floor(F.col("record_seq") / F.lit(chunk_rows)).cast("long").alias("chunk")


def _chunks(records: DataFrame, name: str, chunk_rows: int) -> DataFrame:
    rec = F.struct(*[F.col(c) for c in records.columns])
    return (records.withColumn("chunk", _chunk(chunk_rows))
            .groupBy("batch_id", "chunk")
            .agg(F.sort_array(F.collect_list(rec)).alias(name)))


def build_envelopes(customers: DataFrame, complaints: DataFrame, batches: DataFrame,
                    chunk_rows: int = 10_000) -> DataFrame:
    """One row per (batch, chunk) with records, or per empty batch: the two record arrays and the metadata."""
    # Totals and offsets come from counts alone, so no task has to hold a whole batch.
    counts = (
        batches.select("batch_id", F.lit(0).cast("long").alias("chunk"), F.lit(0).alias("_nc"), F.lit(0).alias("_nk"))
        .unionByName(customers.select("batch_id", _chunk(chunk_rows), F.lit(1).alias("_nc"), F.lit(0).alias("_nk")))
        .unionByName(complaints.select("batch_id", _chunk(chunk_rows), F.lit(0).alias("_nc"), F.lit(1).alias("_nk")))
        .groupBy("batch_id", "chunk").agg(F.sum("_nc").alias("_nc"), F.sum("_nk").alias("_nk")))
    w = Window.partitionBy("batch_id").orderBy("chunk")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = counts.withColumns({
        "customers_offset": F.coalesce(F.sum("_nc").over(before), F.lit(0)).cast("long"),
        "complaints_offset": F.coalesce(F.sum("_nk").over(before), F.lit(0)).cast("long"),
        "total_customers": F.sum("_nc").over(whole).cast("long"),
        "total_complaints": F.sum("_nk").over(whole).cast("long"),
    }).where((F.col("_nc") + F.col("_nk") > 0) | (F.col("total_customers") + F.col("total_complaints") == 0))
    cust = _chunks(customers.select(*schemas.CUSTOMER_RECORDS.fieldNames()), "customers", chunk_rows)
    comp = _chunks(complaints.select(*schemas.COMPLAINT_RECORDS.fieldNames()), "complaints", chunk_rows)
    docs = places.join(cust, ["batch_id", "chunk"], "left").join(comp, ["batch_id", "chunk"], "left").withColumns({
        "customers": F.coalesce("customers", F.array().cast(T.ArrayType(schemas.CUSTOMER_RECORDS))),
        "complaints": F.coalesce("complaints", F.array().cast(T.ArrayType(schemas.COMPLAINT_RECORDS))),
    })
    b = batches.select("batch_id", F.col("landed_at").alias("generated_at"),
                       F.col("generator_tag").alias("generator_version"))
    docs = docs.join(b, "batch_id", "left")
    meta = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METADATA.fields])
    return docs.select("batch_id", "customers", "complaints", meta.alias("metadata"))


def write_envelopes(docs: DataFrame, path: str) -> None:
    """Write documents as JSON, one folder per batch, one document per line."""
    (docs.withColumn("_batch", F.col("batch_id")).drop("batch_id")
     .write.mode("overwrite").options(**JSON_OPTIONS, compression="gzip", maxRecordsPerFile=FILE_DOCUMENTS).partitionBy("_batch").json(path))


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines, one folder per batch."""
    (records.withColumn("_batch", F.col("batch_id"))
     .write.mode("overwrite").options(**JSON_OPTIONS, compression="gzip", maxRecordsPerFile=FILE_RECORDS).partitionBy("_batch").json(path))


def read_envelopes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read documents with the declared schema (no inference); lines of any other form raise an error.

    Returns (customers, complaints, metadata). Record rows carry batch_id and
    ``position``: the record's index within its batch's array.
    """
    docs = spark.read.schema(ENVELOPE).options(mode="FAILFAST", **JSON_OPTIONS).json(path)
    meta = docs.select("metadata.*")

    def explode(name: str, offset: str) -> DataFrame:
        e = docs.select(F.col("metadata.batch_id").alias("_b"), F.col(f"metadata.{offset}").alias("_off"),
                        F.posexplode(name).alias("_pos", "_r"))
        return e.select(F.col("_b").alias("batch_id_doc"), (F.col("_off") + F.col("_pos")).alias("position"), "_r.*")

    return explode("customers", "customers_offset"), explode("complaints", "complaints_offset"), meta


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
