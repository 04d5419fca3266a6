"""Warehouse queries: keys, incremental rules, loads and lookups.

Queries that must write create a new folder under the shared folder
(``spark.checkpoint.dir``) for each call and leave their tables there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.config import RunConfig
from casework.jobs.context import JobContext
from casework.functions import dates
from casework.operators.constraints import CORE_RULES, EXT_RULES, check_constraints as check, enforce
from casework.operators.keys import assign_dense_ids
from casework.plans import daily_summary, load, pipeline, reports, transform, views
from casework.session import new_work_dir, path_exists
from casework.sources.versioned import VersionedTable
from casework.sources.warehouse import CORE_TABLES, EXT_TABLES, Warehouse, conform


def conform_to_table(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Core complaints exactly as the warehouse stores them."""
    c = JobContext(spark, source, cfg).core.complaints
    return c.select("complaint_uuid", "customer_id", "type_id", "severity_id", "complaint_text", "complaint_date",
                    "created_at", "updated_at")


def resolve_foreign_keys(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return JobContext(spark, source, cfg, text=False).core.resolved.select(
        "record_seq", "customer_id", "type_id", "severity_id", "dropped")


def attach_customer_id(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    e = ctx.ext
    return load.attach_customer_id(e.transformed_complaints, e.customers, ctx.cfg, ctx.hot_customers).select(
        "record_seq", "complaint_uuid", "customer_id")


def unresolved_complaints(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg, text=False)
    return load.unresolved(ctx.core.complaints, ctx.raw.resolution_records)


def assign_surrogate_keys(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                          existing: DataFrame | None = None) -> DataFrame:
    """Ids for customers not stored yet, after the stored maximum, in record order."""
    ctx = JobContext(spark, source, cfg)
    if existing is None:
        existing = spark.createDataFrame([], "customer_uuid string, customer_id bigint")
    new = load.insert_if_absent(ctx.raw.customer_records.select("customer_uuid", "record_seq"), existing,
                                "customer_uuid")
    start = existing.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("m")).first()["m"]
    ids = assign_dense_ids(load.materialize(new), "record_seq", "customer_id", int(start), ctx.cfg.id_bucket_rows)
    return ids.select("customer_uuid", "customer_id", "record_seq")


def insert_if_absent(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                     store: str | None = None) -> DataFrame:
    """Append records with a new uuid to the stored record tables; report counts.

    Rows with a NULL uuid cannot be stored and count as skipped, so
    inserted + skipped always equals the incoming row count.
    """
    ctx = JobContext(spark, source, cfg)
    store = store or new_work_dir(spark, "records")
    out = []
    for name, key in (("customer_records", "customer_uuid"), ("complaint_records", "complaint_uuid")):
        incoming = getattr(ctx.raw, name)
        path = f"{store}/{name}"
        if path_exists(spark, path):
            stored = spark.read.schema(incoming.schema).parquet(path)
        else:
            stored = spark.createDataFrame([], incoming.schema)
        new = load.materialize(load.insert_if_absent(incoming, stored, key))
        new.write.mode("append").parquet(path)
        n_in, n_new = incoming.count(), new.count()
        out.append((name, n_new, n_in - n_new))
    return spark.createDataFrame(out, "table_name string, inserted bigint, skipped bigint")


MERGE_COLUMNS = ["first_name", "last_name", "email", "phone", "age_group", "region", "customer_type", "gender",
                 "registration_date"]


def merge_customer_updates(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                           target: str | None = None) -> DataFrame:
    """Upsert customer records into the versioned table at ``target``: the latest record per uuid wins."""
    ctx = JobContext(spark, source, cfg)
    table = VersionedTable(spark, target or new_work_dir(spark, "merged-customers"))
    incoming = transform.demographics(ctx.raw.customer_records)
    merged = table.replace(load.merge_latest(table.read(), incoming, "customer_uuid", MERGE_COLUMNS))
    return merged.select("customer_uuid", "record_seq", "versions", *MERGE_COLUMNS)


def apply_complaint_updates(spark: SparkSession, source: str, cfg: RunConfig | None = None, target: str | None = None,
                            records: DataFrame | None = None) -> DataFrame:
    """Upsert complaint records into the versioned ext complaints table at ``target``.

    A later delivery of a complaint replaces its fields but not its id.
    ``records`` (default: all of the source) may come in portions, in any
    order and more than once. Records that can't be stored go to a folder of
    ``target/quarantine``. The view complaint_summary_ext shows the new state.
    """
    ctx = JobContext(spark, source, cfg)
    target = target or new_work_dir(spark, "complaint-updates")
    table = VersionedTable(spark, f"{target}/complaints")
    customers = load.ext_warehouse_customers(transform.ext_customers(ctx.raw.customer_records, ctx.cfg), ctx.cfg)
    rows, rejected = load.upsert_complaints(table.read(), ctx.raw.complaint_records if records is None else records,
                                            customers, ctx.sev, ctx.cfg, ctx.hot_customers)
    rejected.write.parquet(f"{target}/quarantine/{uuid.uuid4().hex}")
    stored = table.replace(conform(rows, EXT_TABLES["complaints"]))
    views.register_views(spark, {"complaint_summary_ext": views.complaint_summary_ext(stored, ctx.raw.resolution_records)})
    return stored.select("complaint_uuid", "record_seq", "customer_uuid", "complaint_type", "severity", "priority",
                         "status", "channel", "complaint_date", "urgency_score")


def summary_updates_by_batch(spark: SparkSession, source: str, cfg: RunConfig | None = None, target: str | None = None,
                             records: DataFrame | None = None) -> DataFrame:
    """Apply batches of complaint records to the daily summary stored at ``target``; the days each one touched.

    ``records`` (default: all of the source) are upserted batch by batch, in
    order of each batch's smallest record_seq. Records applied before change
    nothing. The view complaint_summary_ext shows the summary as it stands.
    """
    ctx = JobContext(spark, source, cfg)
    table = VersionedTable(spark, target or new_work_dir(spark, "daily-summary"))
    records = ctx.raw.complaint_records if records is None else records
    firsts = load.materialize(records.groupBy("batch_id").agg(F.min("record_seq").alias("first")))
    batches = assign_dense_ids(firsts, "first", "number", 0, ctx.cfg.id_bucket_rows).select("batch_id", "number")
    customers = load.storable_customers(transform.ext_customers(ctx.raw.customer_records, ctx.cfg)).withColumn("customer_id", F.lit(0))
    valid = load.checked_complaints(records, customers, ctx.sev, ctx.cfg, ctx.hot_customers).where("reason is null")
    hours = views.first_resolution_hours(ctx.raw.resolution_records).withColumnRenamed("_hours", "resolution_hours")
    stored, days = table.read(), table.read("days")
    complaints, touched = daily_summary.apply_batches(load.materialize(daily_summary.versions(valid, hours, batches)), stored, days)
    touched = load.materialize(touched)
    table.replace(complaints, days=daily_summary.days_after(touched, days), changes=touched.join(batches, "number"))
    views.register_views(spark, {"complaint_summary_ext": daily_summary.summary(table.read("days").where("total > 0"))})
    return daily_summary.summary(table.read("changes"), "batch_id")


def init_warehouse(spark: SparkSession, source: str, cfg: RunConfig | None = None, root: str | None = None,
                   profile: str = "core") -> DataFrame:
    """Reset the warehouse and report each table's row count."""
    ctx = JobContext(spark, source, cfg)
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"), CORE_TABLES if profile == "core" else EXT_TABLES)
    wh.reset(pipeline.core_lookups(ctx.raw.severity_levels, ctx.raw.complaint_types))
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in wh.tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_mappings(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Name-to-id maps of both lookups, read back from a freshly seeded warehouse."""
    ctx = JobContext(spark, source, cfg)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), CORE_TABLES)
    for name, df in pipeline.core_lookups(ctx.raw.severity_levels, ctx.raw.complaint_types).items():
        wh.overwrite(name, df)
    sev = wh.read("severity_levels").select(F.lit("severity").alias("lookup"), F.col("severity_name").alias("name"),
                                            F.col("severity_id").alias("id"))
    typ = wh.read("complaint_types").select(F.lit("type").alias("lookup"), F.col("type_name").alias("name"),
                                            F.col("type_id").alias("id"))
    return sev.unionByName(typ)


def append_table(spark: SparkSession, source: str, cfg: RunConfig | None = None, root: str | None = None) -> DataFrame:
    """Append prepared core customers and complaints to the tables stored at ``root``."""
    ctx = JobContext(spark, source, cfg)
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"), CORE_TABLES)
    rows = []
    for name, df in (("customers", ctx.core.new_customers), ("complaints", ctx.core.new_complaints)):
        before, given = wh.read(name).count(), df.count()
        wh.append(name, df)
        rows.append((name, before, given, wh.read(name).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_appended bigint, rows_after bigint")


def load_core_into(spark: SparkSession, source: str, root: str, cfg: RunConfig | None = None):
    """Load the source's records into the core warehouse at ``root``."""
    ctx = JobContext(spark, source, cfg)
    wh = Warehouse(spark, root, CORE_TABLES)
    # Stored first, so that texts are cleaned and classified only once. The load removes orphans.
    counts = pipeline.core_load(spark, wh, ctx.core_customers, load.materialize(ctx.complete_complaints), ctx.raw.severity_levels,
                                ctx.raw.complaint_types, ctx.raw.resolution_records, ctx.cfg, ctx.hot_customers)
    return wh, counts


def load_core(spark: SparkSession, source: str, cfg: RunConfig | None = None, root: str | None = None) -> DataFrame:
    """Insert-only core load; returns the stored complaints table."""
    root = root or new_work_dir(spark, "core-warehouse")
    wh, _ = load_core_into(spark, source, root, cfg)
    reports.load_statistics(wh.read("customers"), wh.read("complaints"), wh.read("complaint_resolutions"),
                            wh.read("complaint_types")).write.mode("overwrite").parquet(f"{root}/_statistics")
    return wh.read("complaints").select("complaint_id", "complaint_uuid", "customer_id", "type_id", "severity_id",
                                        "complaint_text", "complaint_date")


EXT_COMPLAINT_KEYS = ("complaint_id", "complaint_uuid", "customer_id", "customer_uuid", "complaint_type", "severity",
                      "priority", "status", "complaint_date", "urgency_score")


def load_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None, root: str | None = None) -> DataFrame:
    """Transform the source's records, reset the ext warehouse and load it; returns its complaints table."""
    ctx = JobContext(spark, source, cfg)
    root = root or new_work_dir(spark, "ext-warehouse")
    pipeline.ext_transform_customers(ctx.raw, f"{root}/transformed", ctx.cfg)
    pipeline.ext_transform_complaints(ctx.raw, f"{root}/transformed", ctx.sev, ctx.cfg)
    return load_ext_tables(spark, f"{root}/transformed", source, cfg, root).select(*EXT_COMPLAINT_KEYS)


def load_ext_tables(spark: SparkSession, transformed: str, source: str, cfg: RunConfig | None = None,
                    root: str | None = None) -> DataFrame:
    """Reset the ext warehouse and load it (audited) from the tables that an
    earlier ext transform wrote to the folder ``transformed``.

    Only lookups and resolution records come from ``source``. Returns the
    stored complaints.
    """
    ctx = JobContext(spark, source, cfg)
    root = root or new_work_dir(spark, "ext-warehouse")
    wh = Warehouse(spark, f"{root}/warehouse", EXT_TABLES)
    pipeline.run_phase(pipeline.AuditLog(spark, f"{root}/audit"), uuid.uuid4().hex, "load",
                       lambda: pipeline.ext_load_staged(spark, wh, transformed, ctx.raw, root, ctx.cfg))
    return wh.read("complaints").drop("record_seq", "created_at", "updated_at")


def sample_resolutions(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                       root: str | None = None) -> DataFrame:
    """Placeholder resolutions for a seeded sample of loaded complaints that
    have no resolution, appended to the core warehouse's resolutions table.

    Without ``root`` the source is first loaded into a new core warehouse.
    A placeholder's sequence number is the negative complaint id: one for each
    complaint, and never the number of a real resolution that comes later.
    The rows pass the table's constraint checks before the append.
    """
    ctx = JobContext(spark, source, cfg)
    if root is None:
        root = new_work_dir(spark, "core-warehouse")
        load_core_into(spark, source, root, cfg)
    wh = Warehouse(spark, root, CORE_TABLES)
    stored = wh.read("complaint_resolutions")
    cand = load.unresolved(wh.read("complaints"), stored)
    rows = load.materialize(load.sample_resolutions(cand, ctx.cfg.sample_size, ctx.cfg))
    keyed = rows.withColumns({
        "resolution_seq": -F.col("complaint_id"),
        "resolution_time_hours": F.col("resolution_time_hours").cast("double"),
        "resolver_name": F.lit(None).cast("string"),
        "customer_satisfaction_score": F.lit(None).cast("int"),
        "created_at": dates.ts_literal(ctx.cfg.as_of)})
    keyed = load.materialize(wh.conform("complaint_resolutions", keyed))
    enforce(check(spark, {"complaint_resolutions": keyed}, CORE_RULES, {"complaints": wh.read("complaints")}))
    wh.append("complaint_resolutions", keyed)
    return rows.select("complaint_id", "resolution_status", "resolution_date", "resolution_time_hours",
                       "resolution_notes")


def derive_resolutions(spark: SparkSession, source: str, cfg: RunConfig | None = None,
                       root: str | None = None) -> DataFrame:
    """Ext resolutions for finished complaints, as the ext load appends them
    to the warehouse's resolutions table."""
    root = root or new_work_dir(spark, "ext-warehouse")
    load_ext(spark, source, cfg, root)
    wh = Warehouse(spark, f"{root}/warehouse", EXT_TABLES)
    return wh.read("complaint_resolutions").select(
        "complaint_id", "complaint_uuid", "resolution_status", "resolution_date", "resolution_time_hours",
        "resolver_name", "resolution_notes", "customer_satisfaction_score")


def check_constraints(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Constraint violations of the rows a core load would write."""
    ctx = JobContext(spark, source, cfg)
    c = ctx.core
    lk = pipeline.core_lookups(ctx.raw.severity_levels, ctx.raw.complaint_types)
    rows = {**lk, "customers": c.new_customers, "complaints": c.new_complaints,
            "complaint_resolutions": c.new_resolutions}
    tables = {name: conform(df, CORE_TABLES[name]) for name, df in rows.items()}
    return check(spark, tables, CORE_RULES)


def check_constraints_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Constraint violations among transformed ext customers and complaints, before a load sets any aside.

    A complaint breaks the foreign key if its customer is none that a load stores.
    """
    ctx = JobContext(spark, source, cfg)
    customers = load.materialize(transform.ext_customers(ctx.raw.customer_records, ctx.cfg))
    complaints = transform.ext_complaints(ctx.raw.complaint_records, ctx.sev, ctx.cfg).kept.withColumns({
        "complaint_date": F.col("complaint_ts"), "customer_id": F.col("customer_uuid")})
    stored = load.storable_customers(customers).withColumn("customer_id", F.col("customer_uuid"))
    return check(spark, {"customers": customers}, EXT_RULES).unionByName(
        check(spark, {"complaints": complaints}, EXT_RULES, {"customers": stored}))
