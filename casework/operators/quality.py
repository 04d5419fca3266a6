"""Data-quality metrics, each computed in one aggregate pass per table.

Reports are long tables (one row per table, metric or column) so that they
can be appended to a quality history and compared across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.config import AGE_GROUPS, REGIONS
from casework.operators.lookups import checked_broadcast


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, NULL count and type of every column, in one pass."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    stack = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(fields)
    ]))
    return agg.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"), stack).select(
        "table_name", "column_name", "row_count", "null_count", "data_type")


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows beyond the first per key; all NULL keys count as one value.

    The struct wrapper makes a NULL key an ordinary (non-NULL) value for the
    distinct count.
    """
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("duplicates")
    ).select(F.lit(table_name).alias("table_name"), "duplicates")


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of a row's JSON form over ``columns``.

    JSON keeps field boundaries and tells NULL (field absent) from '', so
    equal digests mean equal rows up to a SHA-256 collision.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def duplicate_rows(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """Rows that repeat an earlier row in every listed column (NULLs equal).

    Distinct rows are counted by their 32-byte digest, so the shuffle moves
    digests instead of whole rows with their long texts.
    """
    distinct = df.select(row_digest(columns).alias("_d")).distinct().select(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("_rows")).select(
        F.lit(table_name).alias("table_name"), (F.col("_rows") - distinct).alias("duplicates"))


def domain_violations(customers: DataFrame, complaints: DataFrame, severity_names: list[str],
                      complaint_types: DataFrame, as_of_col: F.Column) -> DataFrame:
    """Counts of invalid demographics, severities, types and future dates.

    Comparisons are exact; NULL is invalid. Types are checked by a join with
    the type table, however many there are.
    """
    def invalid(c: str, allowed) -> F.Column:
        return F.count_if(~F.coalesce(F.col(c).isin(*allowed), F.lit(False)))

    cust = customers.agg(invalid("age_group", [*AGE_GROUPS, "Unknown"]).alias("invalid_age_groups"),
                         invalid("region", [*REGIONS, "Unknown"]).alias("invalid_regions"))
    known = complaint_types.select(F.col("type_name").alias("complaint_type")).distinct().withColumn("_known", F.lit(True))
    typed = complaints.select("severity", "complaint_type", "complaint_date").join(checked_broadcast(known), "complaint_type", "left")
    comp = typed.agg(invalid("severity", severity_names).alias("invalid_severities"),
                     F.count_if(F.col("_known").isNull()).alias("invalid_types"),
                     F.count_if(F.col("complaint_date") > as_of_col).alias("future_dates"))
    names = ["invalid_age_groups", "invalid_regions"]
    a = cust.unpivot([], names, "check_name", "violations")
    b = comp.unpivot([], ["invalid_severities", "invalid_types", "future_dates"], "check_name", "violations")
    return a.unionByName(b).select("check_name", F.col("violations").cast("long"))


def orphan_report(complaints: DataFrame, customers: DataFrame, sample_size: int = 10) -> DataFrame:
    """Distinct customer uuids referenced by complaints but absent from
    customers, with the smallest ``sample_size`` of them.

    A NULL reference is one unknown value when customers hold no NULL key, and
    comes first in the sample.
    The sample is a bounded top-k; the set itself is never gathered.
    """
    refs = complaints.select("customer_uuid").distinct()
    known = customers.select("customer_uuid").distinct()
    unknown = refs.join(known, refs["customer_uuid"].eqNullSafe(known["customer_uuid"]), "left_anti")
    sample = (unknown.orderBy(F.col("customer_uuid").asc_nulls_first()).limit(sample_size)
              .agg(F.sort_array(F.collect_list(F.struct("customer_uuid"))).getField("customer_uuid").alias("s")))
    return unknown.agg(F.count(F.lit(1)).alias("orphaned_customers")).select(
        "orphaned_customers", sample.select("s").scalar().alias("sample"))
