"""Headered CSV (or JSON) staging of tables.

CSV written with NULL as \\N, quoting and no whitespace trimming, so that
multi-line text, commas, padding and the empty string all read back exactly
and stay distinct from NULL.

A file whose texts span lines is read by one task, so files are kept short:
each holds at most ``FILE_ROWS`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "json")
FILE_ROWS = 200_000

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "lineSep": "\n",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": "", "mode": "FAILFAST"}
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def write_table(df: DataFrame, path: str, fmt: str = "csv", compression: str = "none") -> int:
    """Overwrite ``path`` with ``df``; return the rows written.

    ``compression`` is a codec such as gzip; ``read_table`` knows it by the files' names.

    The count is observed while writing, so the data is read once.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").options(maxRecordsPerFile=FILE_ROWS, compression=compression)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.options(**JSON_OPTIONS).json(path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
