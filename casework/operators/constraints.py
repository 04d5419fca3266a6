"""Warehouse constraint checks run before a write.

Parquet tables cannot enforce NOT NULL, UNIQUE, foreign keys or string
limits, so the rows bound for a table are validated first: one aggregate
pass per table for NOT NULL, UNIQUE and length, and one anti join per
foreign key. The result lists only (table, rule, column) with violations.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    not_null: tuple = ()
    unique: tuple = ()
    max_length: dict = field(default_factory=dict)
    foreign_keys: dict = field(default_factory=dict)  # column -> (parent table, parent column)


CORE_RULES = {
    "severity_levels": TableRules(not_null=("severity_name", "severity_level"),
                                  unique=("severity_name", "severity_level"),
                                  max_length={"severity_name": 20}),
    "complaint_types": TableRules(not_null=("type_name", "category"), unique=("type_name",),
                                  max_length={"type_name": 50, "category": 30}),
    "customers": TableRules(not_null=("customer_uuid", "age_group", "region", "customer_type", "gender"),
                            unique=("customer_uuid",),
                            max_length={"customer_uuid": 36, "age_group": 10, "region": 20,
                                        "customer_type": 20, "gender": 30}),
    "complaints": TableRules(not_null=("complaint_uuid", "customer_id", "type_id", "severity_id",
                                       "complaint_text", "complaint_date"),
                             unique=("complaint_uuid",), max_length={"complaint_uuid": 36},
                             foreign_keys={"customer_id": ("customers", "customer_id"),
                                           "type_id": ("complaint_types", "type_id"),
                                           "severity_id": ("severity_levels", "severity_id")}),
    "complaint_resolutions": TableRules(not_null=("complaint_id", "resolution_status"),
                                        max_length={"resolution_status": 20},
                                        foreign_keys={"complaint_id": ("complaints", "complaint_id")}),
}

EXT_RULES = {
    "severity_levels": CORE_RULES["severity_levels"],
    "complaint_types": CORE_RULES["complaint_types"],
    "customers": TableRules(not_null=("customer_uuid", "first_name", "last_name", "email"), unique=("customer_uuid",),
                            max_length={"customer_uuid": 36, "email": 255, "full_name": 200, "first_name": 100,
                                        "last_name": 100, "email_domain": 100, "phone": 50, "gender": 50,
                                        "region": 50, "customer_type": 50, "customer_segment": 50, "age_group": 20}),
    "complaints": TableRules(not_null=("complaint_uuid", "customer_uuid", "complaint_type", "complaint_text",
                                       "severity", "priority", "status", "complaint_date"),
                             unique=("complaint_uuid",),
                             max_length={"complaint_uuid": 36, "customer_uuid": 36, "complaint_type": 100,
                                         "severity": 50, "status": 50, "channel": 50},
                             foreign_keys={"customer_id": ("customers", "customer_id")}),
    "complaint_resolutions": TableRules(not_null=("complaint_id", "resolution_status"),
                                        max_length={"resolution_status": 50},
                                        foreign_keys={"complaint_id": ("complaints", "complaint_id")}),
}

RESULT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def check_table(name: str, df: DataFrame, rules: TableRules, parents: dict[str, DataFrame]) -> DataFrame:
    checks = []
    for c in rules.not_null:
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c in rules.unique:
        checks.append(("unique", c, F.count(c) - F.count_distinct(c)))
    for c, limit in rules.max_length.items():
        checks.append(("max_length", c, F.count_if(F.length(c) > limit)))
    parts = []
    if checks:
        agg = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                     F.col(f"v{i}").cast("long").alias("violations"))
            for i, (rule, c, _) in enumerate(checks)]))))
    for c, (parent, pcol) in rules.foreign_keys.items():
        keys = parents[parent].select(F.col(pcol).alias(c)).distinct()
        missing = df.where(F.col(c).isNotNull()).join(keys, c, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(c).alias("column_name"),
            "violations"))
    return reduce(DataFrame.unionByName, parts)


def check_constraints(spark: SparkSession, tables: dict[str, DataFrame],
                      rules: dict[str, TableRules] = CORE_RULES,
                      parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations of the given tables; ``parents`` supplies foreign-key
    targets that are not among ``tables`` (defaults to ``tables``)."""
    scope = {**(parents or {}), **tables}
    parts = [check_table(n, df, rules[n], scope) for n, df in tables.items() if n in rules]
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


class ConstraintViolation(RuntimeError):
    pass


def enforce(violations: DataFrame) -> None:
    """Raise before a write when any rule is broken."""
    rows = violations.limit(20).collect()
    if rows:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in rows)
        raise ConstraintViolation(f"write refused: {detail}")
