"""End-to-end runs: extract, transform and load as audited phases.

Each phase reads what the previous phase staged, so a run can start at any
phase from staged files and reach the same warehouse. Every phase appends one
audit row (status, timings, row counts, error text), also when it fails.
"""

from __future__ import annotations

import traceback
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casework import schemas
from casework.config import RunConfig
from casework.functions.dates import ts_literal
from casework.functions.rules import SeverityRules
from casework.operators import quality
from casework.operators.constraints import CORE_RULES, EXT_RULES, check_constraints, enforce
from casework.operators.joins import hot_keys
from casework.operators.numbered import keep_first_in_place
from casework.plans import load, reports, transform, views
from casework.session import COMPRESSION
from casework.sources.tables import RawTables
from casework.sources.warehouse import CORE_TABLES, EXT_TABLES, Warehouse

AUDIT_SCHEMA = schemas.struct(
    ("run_id", schemas.S), ("phase", schemas.S), ("status", schemas.S), ("started_at", schemas.TS),
    ("finished_at", schemas.TS), ("rows_in", schemas.L), ("rows_out", schemas.L), ("error", schemas.S),
)


class AuditLog:
    """Append-only table of phase runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def record(self, run_id: str, phase: str, status: str, started: datetime, finished: datetime,
               rows_in: int | None, rows_out: int | None, error: str | None) -> None:
        row = [(run_id, phase, status, started, finished, rows_in, rows_out, error)]
        self.spark.createDataFrame(row, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)


class PhaseFailed(RuntimeError):
    pass


def run_phase(audit: AuditLog, run_id: str, phase: str, body) -> tuple[int, int]:
    """Run ``body`` (returning rows_in, rows_out) and audit it either way."""
    started = datetime.now()
    try:
        rows_in, rows_out = body()
    except Exception as exc:
        audit.record(run_id, phase, "FAILED", started, datetime.now(), None, None,
                     "".join(traceback.format_exception_only(type(exc), exc)).strip())
        raise PhaseFailed(f"{phase} failed: {exc}") from exc
    audit.record(run_id, phase, "SUCCESS", started, datetime.now(), rows_in, rows_out, None)
    return rows_in, rows_out


def _count(df: DataFrame) -> int:
    return df.count()


def core_lookups(severity_levels: DataFrame, complaint_types: DataFrame) -> dict[str, DataFrame]:
    return {
        "severity_levels": severity_levels.select("severity_id", "severity_name", "severity_level", "description"),
        "complaint_types": complaint_types.select("type_id", "type_name", "category", "description"),
    }


# ----------------------------------------------------------------- stages

def stage_raw(raw: RawTables, folder: str) -> tuple[int, int]:
    """Copy the raw record tables and lookups to ``folder`` as Parquet."""
    n_in = n_out = 0
    for name in ("customer_records", "complaint_records", "resolution_records", "severity_levels",
                 "complaint_types", "staged_batches"):
        df = getattr(raw, name)
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet", compression=COMPRESSION)
        if name in ("customer_records", "complaint_records"):
            n_in += _count(df)
            n_out += _count(raw.spark.read.parquet(f"{folder}/{name}.parquet"))
    return n_in, n_out


def core_transform(raw: RawTables, folder: str, cfg: RunConfig) -> tuple[int, int]:
    """Transform staged core records; write both tables and the quality report."""
    sev = SeverityRules.from_table(raw.severity_levels)
    hot = hot_keys(raw.complaint_records.select("customer_uuid"), "customer_uuid", cfg.skew_fraction)
    customers = transform.core_customers(raw.customer_records)
    complaints = transform.core_complaints_in_place(raw.complaint_records, customers, sev, cfg, hot, extra=["created_at"])
    customers.write.mode("overwrite").parquet(f"{folder}/customers", compression=COMPRESSION)
    complaints.write.mode("overwrite").parquet(f"{folder}/complaints", compression=COMPRESSION)
    spark = raw.spark
    t_cust = spark.read.parquet(f"{folder}/customers")
    t_comp = spark.read.parquet(f"{folder}/complaints")
    report = core_quality_report(t_cust, t_comp, raw, sev, cfg)
    report.write.mode("overwrite").parquet(f"{folder}/quality_report")
    counts = [("customers", _count(raw.customer_records), _count(t_cust)),
              ("complaints", _count(raw.complaint_records), _count(t_comp))]
    spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint").coalesce(1).write.mode(
        "overwrite").parquet(f"{folder}/row_counts")
    return sum(c[1] for c in counts), sum(c[2] for c in counts)


def core_quality_report(customers: DataFrame, complaints: DataFrame, raw: RawTables, sev: SeverityRules,
                        cfg: RunConfig) -> DataFrame:
    """One long table: null profile, duplicate keys and domain checks."""
    nulls = quality.null_profile(customers, "customers").unionByName(quality.null_profile(complaints, "complaints"))
    nulls = nulls.select("table_name", F.concat_ws(":", F.lit("nulls"), "column_name").alias("metric"),
                         F.col("null_count").cast("double").alias("value"))
    dups = quality.duplicate_keys(customers, "customer_uuid", "customers").unionByName(
        quality.duplicate_keys(complaints, "complaint_uuid", "complaints"))
    dups = dups.select("table_name", F.lit("duplicate_keys").alias("metric"), F.col("duplicates").cast("double").alias("value"))
    dom = quality.domain_violations(customers, complaints, sev.names(), raw.complaint_types, ts_literal(cfg.as_of))
    dom = dom.select(F.lit("transformed").alias("table_name"), F.col("check_name").alias("metric"),
                     F.col("violations").cast("double").alias("value"))
    return nulls.unionByName(dups).unionByName(dom)


@dataclass
class CoreLoadCounts:
    customers_inserted: int
    customers_skipped: int
    complaints_inserted: int
    complaints_skipped: int
    complaints_dropped: int
    resolutions_inserted: int


def core_load(spark: SparkSession, wh: Warehouse, customers_t: DataFrame, complaints_t: DataFrame,
              severity_levels: DataFrame, complaint_types: DataFrame, resolution_records: DataFrame,
              cfg: RunConfig, hot: list | None = None) -> CoreLoadCounts:
    """Insert-only load: customers, then complaints, then resolutions.

    Lookups are created when missing. Every write is validated first and
    refused on any violation. New rows are computed against the tables as
    they stood before this load, so a rerun after a stop inserts only what is
    still missing and never duplicates a uuid.
    """
    lk = core_lookups(severity_levels, complaint_types)
    for name, df in lk.items():
        if not wh.exists(name):
            enforce(check_constraints(spark, {name: df}, CORE_RULES))
            wh.overwrite(name, df)
    sev_t, typ_t = wh.read("severity_levels"), wh.read("complaint_types")
    first = not wh.exists("customers")
    plan = load.plan_core_load(
        customers_t, complaints_t, sev_t, typ_t, resolution_records, cfg,
        None if first else wh.read("customers"),
        None if first or not wh.exists("complaints") else wh.read("complaints"),
        None if first or not wh.exists("complaint_resolutions") else wh.read("complaint_resolutions"),
        hot)
    parents = {"severity_levels": sev_t, "complaint_types": typ_t, "customers": plan.customers,
               "complaints": plan.complaints}
    enforce(check_constraints(spark, {"customers": wh.conform("customers", plan.new_customers)}, CORE_RULES, parents))
    wh.append("customers", plan.new_customers)
    enforce(check_constraints(spark, {"complaints": wh.conform("complaints", plan.new_complaints)}, CORE_RULES,
                              parents))
    wh.append("complaints", plan.new_complaints)
    new_res = load.materialize(plan.new_resolutions)
    enforce(check_constraints(spark, {"complaint_resolutions": wh.conform("complaint_resolutions", new_res)},
                              CORE_RULES, parents))
    wh.append("complaint_resolutions", new_res)
    incoming = customers_t.count()
    ins_c = plan.new_customers.count()
    resolved_counts = plan.resolved.agg(F.count(F.lit(1)).alias("n"), F.count_if("dropped").alias("d")).first()
    ins_k = plan.new_complaints.count()
    return CoreLoadCounts(ins_c, incoming - ins_c, ins_k, resolved_counts["n"] - resolved_counts["d"] - ins_k,
                          resolved_counts["d"], new_res.count())


def core_views(wh: Warehouse, resolution_records: DataFrame, cfg: RunConfig) -> dict[str, DataFrame]:
    analytics = views.complaint_analytics(wh.read("complaints"), wh.read("customers"), wh.read("complaint_types"),
                                          wh.read("severity_levels"), resolution_records, cfg)
    return {"complaint_analytics": analytics, "complaint_summary": views.complaint_summary(analytics)}


def core_reports(wh: Warehouse, resolution_records: DataFrame, cfg: RunConfig) -> dict[str, DataFrame]:
    """The published reports of a stored core warehouse."""
    v = core_views(wh, resolution_records, cfg)
    analytics, summary = v["complaint_analytics"], v["complaint_summary"]
    return {
        "resolved_by_region_severity": reports.resolved_by_region_severity(analytics),
        "top_types_by_customer_type": reports.top_types_by_customer_type(analytics),
        "daily_trend": reports.daily_trend(summary, cfg),
        "high_priority_backlog": reports.high_priority_backlog(analytics),
        "data_freshness": reports.data_freshness(wh.read("complaints")),
        "table_volumes": reports.table_volumes(wh.read("customers"), wh.read("complaints")),
    }


def core_transformed_schemas(raw: RawTables, cfg: RunConfig) -> dict[str, StructType]:
    """Schemas of the two tables that the core transform writes."""
    customers = transform.core_customers(raw.spark.createDataFrame([], schemas.CUSTOMER_RECORDS))
    complaints = transform.core_complaints(raw.spark.createDataFrame([], schemas.COMPLAINT_RECORDS), customers,
                                           SeverityRules.from_table(raw.severity_levels), cfg, extra=["created_at"])
    return {"customers": customers.schema, "complaints": complaints.schema}


def run_core(spark: SparkSession, source: str, work: str, cfg: RunConfig, start: str = "extract",
             stop: str = "load") -> DataFrame:
    """Run the core pipeline from ``start`` through ``stop`` (extract, transform or load).

    Folders under ``work``: staged/ (raw copies), transformed/, warehouse/
    and audit/. Returns one row per phase run: phase, status, rows_in,
    rows_out. A failed phase is reported and later phases do not run.
    """
    run_id = uuid.uuid4().hex
    audit = AuditLog(spark, f"{work}/audit")
    phases = ["extract", "transform", "load"]
    staged, transformed = f"{work}/staged", f"{work}/transformed"
    wh = Warehouse(spark, f"{work}/warehouse", CORE_TABLES)

    def extract():
        return stage_raw(RawTables(spark, source), staged)

    def do_transform():
        return core_transform(RawTables(spark, staged), transformed, cfg)

    def do_load():
        raw = RawTables(spark, staged)
        cust = spark.read.parquet(f"{transformed}/customers")
        comp = spark.read.parquet(f"{transformed}/complaints")
        hot = hot_keys(comp.select("customer_uuid"), "customer_uuid", cfg.skew_fraction)
        counts = core_load(spark, wh, cust, comp, raw.severity_levels, raw.complaint_types,
                           raw.resolution_records, cfg, hot)
        v = core_views(wh, raw.resolution_records, cfg)
        views.register_views(spark, {**v, **{n: wh.read(n) for n in CORE_TABLES}})
        reports.top_types_by_customer_type(v["complaint_analytics"]).write.mode("overwrite").parquet(
            f"{work}/reports/top_types_by_customer_type")
        reports.daily_trend(v["complaint_summary"], cfg).write.mode("overwrite").parquet(f"{work}/reports/daily_trend")
        rows_in = cust.count() + comp.count()
        return rows_in, counts.customers_inserted + counts.complaints_inserted

    bodies = {"extract": extract, "transform": do_transform, "load": do_load}
    for phase in phases[phases.index(start):phases.index(stop) + 1]:
        try:
            run_phase(audit, run_id, phase, bodies[phase])
        except PhaseFailed:
            break
    return audit.read().where(F.col("run_id") == run_id).select("phase", "status", "rows_in", "rows_out")


# -------------------------------------------------------------------- ext

def ext_load(spark: SparkSession, wh: Warehouse, plan: load.ExtLoad, lookups: dict[str, DataFrame],
             quarantine_path: str) -> dict:
    """Reset the ext warehouse and load customers, complaints and derived resolutions.

    Each table's own rows are checked before they are written.
    """
    enforce(check_constraints(spark, lookups, EXT_RULES))
    wh.reset(lookups)
    for name, df in (("customers", plan.customers), ("complaints", plan.complaints),
                     ("complaint_resolutions", plan.resolutions)):
        rows = wh.conform(name, df)
        parents = {n: wh.read(n) for n in ("customers", "complaints") if n != name}
        enforce(check_constraints(spark, {name: rows}, EXT_RULES, parents))
        wh.append(name, rows)
    plan.quarantine.write.mode("overwrite").parquet(quarantine_path)
    set_aside = spark.read.parquet(quarantine_path)
    return {"customers": wh.read("customers").count(), "complaints": wh.read("complaints").count(),
            "resolutions": wh.read("complaint_resolutions").count(),
            "unmatched_complaints": set_aside.where("reason = 'no_customer'").count()}


def ext_load_staged(spark: SparkSession, wh: Warehouse, transformed: str, raw: RawTables, work: str,
                    cfg: RunConfig) -> tuple[int, int]:
    """Load the ext warehouse from the tables that the ext transform wrote to ``transformed``.

    Writes quarantine and statistics under ``work``; returns staged and loaded rows.
    """
    customers, complaints = (spark.read.parquet(f"{transformed}/{n}") for n in ("customers", "complaints"))
    hot = hot_keys(complaints.select("customer_uuid"), "customer_uuid", cfg.skew_fraction)
    plan = load.plan_ext_load_of(customers, complaints, cfg, hot)
    # Checked, written and read for resolutions: the wide rows are joined with their ids only once.
    plan.complaints = load.materialize(plan.complaints)
    plan.resolutions = load.derive_resolutions(plan.complaints, cfg)
    counts = ext_load(spark, wh, plan, core_lookups(raw.severity_levels, raw.complaint_types),
                      f"{work}/quarantine")
    matched = raw.resolution_records.join(wh.read("complaints").select("complaint_uuid"), "complaint_uuid", "left_semi")
    reports.load_statistics_ext(wh.read("customers"), wh.read("complaints"), matched).write.mode("overwrite").parquet(
        f"{work}/statistics")
    return customers.count() + complaints.count(), counts["customers"] + counts["complaints"]


def ext_views(wh: Warehouse, resolution_records: DataFrame, cfg: RunConfig) -> dict[str, DataFrame]:
    return {"complaint_analytics_ext": views.complaint_analytics_ext(
                wh.read("complaints"), wh.read("customers"), wh.read("severity_levels"), resolution_records, cfg),
            "complaint_summary_ext": views.complaint_summary_ext(wh.read("complaints"), resolution_records)}


def ext_reports(wh: Warehouse, resolution_records: DataFrame, cfg: RunConfig) -> dict[str, DataFrame]:
    """The published reports of a stored ext warehouse."""
    v = ext_views(wh, resolution_records, cfg)
    analytics, summary = v["complaint_analytics_ext"], v["complaint_summary_ext"]
    return {
        "resolved_by_type": reports.resolved_by_type(analytics),
        "satisfaction_by_region": reports.satisfaction_by_region(analytics),
        "daily_trend_ext": reports.daily_trend_ext(summary, cfg),
        "analytics_preview": reports.analytics_preview(views.first_of_analytics_ext(
            wh.read("complaints"), wh.read("customers"), wh.read("severity_levels"), resolution_records, cfg)),
        "summary_by_day": reports.summary_by_day(summary),
        "severity_counts": reports.severity_counts(wh.read("complaints")),
    }


def run_ext(spark: SparkSession, source: str, work: str, cfg: RunConfig, raise_on_failure: bool = True,
            start: str = "transform") -> DataFrame:
    """Run the ext pipeline: transform (with quality report), then load what it wrote.

    With ``start="load"`` the tables of an earlier transform in ``work`` are loaded.

    Every phase is audited; a failure is recorded and then raised.
    """
    run_id = uuid.uuid4().hex
    audit = AuditLog(spark, f"{work}/audit")
    raw = RawTables(spark, source)
    transformed = f"{work}/transformed"
    wh = Warehouse(spark, f"{work}/warehouse", EXT_TABLES)

    def do_transform():
        sev = SeverityRules.from_table(raw.severity_levels)
        n_c = ext_transform_customers(raw, transformed, cfg)
        n_k = ext_transform_complaints(raw, transformed, sev, cfg)
        t_cust = spark.read.parquet(f"{transformed}/customers")
        t_comp = spark.read.parquet(f"{transformed}/complaints")
        ext_quality_report(t_cust, t_comp).write.mode("overwrite").parquet(f"{transformed}/quality_report")
        return raw.customer_records.count() + raw.complaint_records.count(), n_c + n_k

    def do_load():
        counts = ext_load_staged(spark, wh, transformed, raw, work, cfg)
        views.register_views(spark, ext_views(wh, raw.resolution_records, cfg))
        return counts

    bodies = {"transform": do_transform, "load": do_load}
    for phase, body in list(bodies.items())[list(bodies).index(start):]:
        try:
            run_phase(audit, run_id, phase, body)
        except PhaseFailed:
            if raise_on_failure:
                raise
            break
    return audit.read().where(F.col("run_id") == run_id).select("phase", "status", "rows_in", "rows_out")


def ext_transform_customers(raw: RawTables, folder: str, cfg: RunConfig) -> int:
    """Write the ext-cleaned customers to ``folder``/customers; return their count."""
    transform.ext_customers(raw.customer_records, cfg, keep_first_in_place).write.mode("overwrite").parquet(f"{folder}/customers", compression=COMPRESSION)
    return raw.spark.read.parquet(f"{folder}/customers").count()


def ext_transform_complaints(raw: RawTables, folder: str, sev: SeverityRules, cfg: RunConfig) -> int:
    """Quarantine bad dates, write the ext-cleaned complaints (with imputed
    hours) to ``folder``/complaints; return their count. In strict mode any
    unparseable date fails the job before anything is written."""
    comp = transform.ext_complaints(raw.complaint_records, sev, cfg, keep_first_in_place)
    if cfg.strict_dates and comp.quarantined.limit(1).count():
        raise ValueError("unparseable complaint dates in strict mode")
    comp.quarantined.select(F.lit("complaint").alias("kind"), "record_seq", "reason").write.mode(
        "overwrite").parquet(f"{folder}/quarantine")
    comp.kept.write.mode("overwrite").parquet(f"{folder}/complaints", compression=COMPRESSION)
    return raw.spark.read.parquet(f"{folder}/complaints").count()


def ext_quality_report(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    nulls = quality.null_profile(customers, "customers").unionByName(quality.null_profile(complaints, "complaints"))
    nulls = nulls.select("table_name", F.concat_ws(":", F.lit("nulls"), "column_name").alias("metric"),
                         F.col("null_count").cast("double").alias("value"))
    c_cols = [c for c in customers.columns if c not in ("record_seq", "created_at")]
    k_cols = [c for c in complaints.columns if c not in ("record_seq", "created_at")]
    dups = quality.duplicate_rows(customers, c_cols, "customers").unionByName(
        quality.duplicate_rows(complaints, k_cols, "complaints"))
    dups = dups.select("table_name", F.lit("duplicate_rows").alias("metric"), F.col("duplicates").cast("double").alias("value"))
    orphans = quality.orphan_report(complaints, customers).select(
        F.lit("complaints").alias("table_name"), F.lit("orphaned_customers").alias("metric"),
        F.col("orphaned_customers").cast("double").alias("value"))
    return nulls.unionByName(dups).unionByName(orphans)
