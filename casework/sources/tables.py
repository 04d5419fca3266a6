"""Raw input tables, read as Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework import schemas

# Record tables carry long free text; cleaning them is CPU-bound. Each has a
# unique sequence column to spread rows by.
TEXT_HEAVY = {"complaint_records": "record_seq", "customer_records": "record_seq",
              "resolution_records": "resolution_seq"}


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.RAW[name]).parquet(f"{source.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, spark: SparkSession, key: str) -> DataFrame:
    """Give a scan at least one partition per core.

    A large input already splits into many more partitions than there are
    cores and is returned as it is, with no shuffle. A small input that
    arrives as one or two row groups would run its text work in one or two
    tasks; it is redistributed so every core takes a share.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


class RawTables:
    """The six raw tables of one source folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.RAW:
            raise AttributeError(name)
        if name not in self._cache:
            df = read_raw(self.spark, self.source, name)
            self._cache[name] = spread(df, self.spark, TEXT_HEAVY[name]) if name in TEXT_HEAVY else df
        return self._cache[name]
