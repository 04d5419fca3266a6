"""The warehouse: one Parquet folder per table under a root folder.

Writes go through Spark's file commit protocol, so a job killed before it
commits leaves no visible rows; readers always apply the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casework import schemas
from casework.session import COMPRESSION, path_exists

CORE_TABLES = {
    "severity_levels": schemas.LOOKUP_SEVERITY,
    "complaint_types": schemas.LOOKUP_TYPES,
    "customers": schemas.CORE_CUSTOMERS,
    "complaints": schemas.CORE_COMPLAINTS,
    "complaint_resolutions": schemas.CORE_RESOLUTIONS,
}

EXT_TABLES = {
    "severity_levels": schemas.LOOKUP_SEVERITY,
    "complaint_types": schemas.LOOKUP_TYPES,
    "customers": schemas.EXT_CUSTOMERS,
    "complaints": schemas.EXT_COMPLAINTS,
    "complaint_resolutions": schemas.EXT_RESOLUTIONS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto the schema's columns and types, in schema order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, tables: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The stored table, or an empty typed table when it does not exist."""
        schema = self.tables[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        return conform(df, self.tables[name])

    def overwrite(self, name: str, df: DataFrame) -> None:
        self.conform(name, df).write.mode("overwrite").parquet(self.path(name), compression=COMPRESSION)

    def append(self, name: str, df: DataFrame) -> None:
        self.conform(name, df).write.mode("append").parquet(self.path(name), compression=COMPRESSION)

    def reset(self, lookups: dict[str, DataFrame]) -> None:
        """Drop and recreate every table empty, then seed the lookups."""
        for name, schema in self.tables.items():
            if name in lookups:
                self.overwrite(name, lookups[name])
            else:
                self.overwrite(name, self.spark.createDataFrame([], schema))
