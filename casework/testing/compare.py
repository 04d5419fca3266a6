"""Compare a Spark result with DuckDB SQL run over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("complaint_records", "customer_records", "resolution_records", "staged_batches",
              "severity_levels", "complaint_types", "documents")
JOB_MODULES = ("fields", "prepare", "quality", "reports", "warehouse", "io", "runs", "streams")


def sql_files() -> dict[str, str]:
    folder = Path(importlib.import_module("casework.jobs").__file__).parent
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}


def job(name: str):
    for mod in JOB_MODULES:
        m = importlib.import_module(f"casework.jobs.{mod}")
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def compare(spark_df: DataFrame, cols: list[str], rows: list[tuple], tol: float = 1e-9,
            ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the expected rows (empty when equal)."""
    problems = []
    if spark_df.columns != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in rows]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_close(a, b, tol) for a, b in zip(g, e)):
            problems.append(f"got {g!r:.400} expected {e!r:.400}")
            if len(problems) > 5:
                break
    return problems


def check(spark: SparkSession, source: str, name: str, **kw) -> list[str]:
    cols, rows = duckdb_rows(source, sql_files()[name])
    return compare(job(name)(spark, source), cols, rows, **kw)
