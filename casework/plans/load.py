"""Warehouse loads: insert-only core load and reset-and-load ext load.

Both loads compute the rows to write as DataFrames first (this module), and
the jobs write them in order: customers, complaints, resolutions. New rows
are stored once with their ids, so that checks, counts and writes read one
fixed set of rows even while the target table is being appended.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework import config as C
from casework import schemas
from casework.config import RunConfig
from casework.functions import dates, draws
from casework.functions.rules import SeverityRules
from casework.operators.joins import salted_join
from casework.operators.keys import store_with_ids
from casework.operators.lookups import checked_broadcast
from casework.operators.numbered import choose, well_numbered
from casework.operators.prepare import keep_first
from casework.plans import transform
from casework.session import COMPRESSION, new_work_dir
from casework.sources.tables import RawTables


RESOLUTION_STATUS_DEFAULT = "Open"


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in a new folder, compressed, and read it back."""
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- core

def resolve_foreign_keys(complaints: DataFrame, customer_ids: DataFrame, severity_levels: DataFrame,
                         complaint_types: DataFrame, cfg: RunConfig, hot: list | None = None) -> DataFrame:
    """Attach customer_id, type_id and severity_id by exact, case-sensitive
    name; ``dropped`` is true when any of the three is missing.

    ``customer_ids`` holds (customer_uuid, customer_id) once per uuid. The
    customer join splits hot customers; both lookups are broadcast.
    """
    ids = customer_ids.select("customer_uuid", "customer_id")
    with_cust = salted_join(complaints, ids, "customer_uuid", "left", hot, cfg.salt_buckets)
    sev = checked_broadcast(severity_levels.select(F.col("severity_name").alias("severity"), "severity_id"))
    typ = checked_broadcast(complaint_types.select(F.col("type_name").alias("complaint_type"), "type_id"))
    out = with_cust.join(sev, "severity", "left").join(typ, "complaint_type", "left")
    return out.withColumn(
        "dropped",
        F.col("customer_id").isNull() | F.col("type_id").isNull() | F.col("severity_id").isNull(),
    )


@dataclass
class CoreLoad:
    """Rows a core load inserts, plus the full tables as they stand after it."""

    new_customers: DataFrame
    new_complaints: DataFrame
    new_resolutions: DataFrame
    customers: DataFrame
    complaints: DataFrame
    resolutions: DataFrame
    resolved: DataFrame            # every transformed complaint with its ids and dropped flag
    incoming_customers: DataFrame  # customer records with a uuid
    counts: dict = field(default_factory=dict)


def plan_core_load(transformed_customers: DataFrame, transformed_complaints: DataFrame,
                   severity_levels: DataFrame, complaint_types: DataFrame, resolution_records: DataFrame,
                   cfg: RunConfig, stored_customers: DataFrame | None = None,
                   stored_complaints: DataFrame | None = None,
                   stored_resolutions: DataFrame | None = None,
                   hot_customers: list | None = None) -> CoreLoad:
    """Plan an insert-only core load of transformed records against stored tables.

    ``transformed_customers`` are core_customers rows and
    ``transformed_complaints`` transform_core rows with the raw ``created_at``
    (complete complaints whose orphans are not yet removed are accepted too:
    the customer id lookup removes them).
    Customers: first record per new uuid, ids after the stored maximum in
    record_seq order. Complaints: rows that resolve all three keys, first per
    new uuid, ids likewise. Resolutions: resolution records of all loaded
    complaints that are not stored yet.
    """
    spark = transformed_customers.sparkSession
    as_of = dates.ts_literal(cfg.as_of)
    first_load = stored_customers is None

    def empty(schema):
        return spark.createDataFrame([], schema)

    stored_customers = empty(schemas.CORE_CUSTOMERS) if first_load else stored_customers
    stored_complaints = empty(schemas.CORE_COMPLAINTS) if stored_complaints is None else stored_complaints
    stored_resolutions = empty(schemas.CORE_RESOLUTIONS) if stored_resolutions is None else stored_resolutions

    fresh = transformed_customers
    if not first_load:
        fresh = fresh.join(stored_customers.select("customer_uuid"), "customer_uuid", "left_anti")
    fresh = keep_first(fresh, "customer_uuid")
    start = 0 if first_load else _max_id(stored_customers, "customer_id")
    new_customers = store_with_ids(
        fresh.select("customer_uuid", "age_group", "region", "customer_type", "gender", "record_seq")
        .withColumn("created_at", as_of), "record_seq", "customer_id", start)
    customers = new_customers.select(*stored_customers.columns)
    if not first_load:
        customers = stored_customers.unionByName(customers)

    resolved = resolve_foreign_keys(
        transformed_complaints.select(
            "record_seq", "complaint_uuid", "customer_uuid", "complaint_type", "severity", "complaint_text",
            "complaint_date", F.col("created_at").alias("source_created_at")),
        customers, severity_levels, complaint_types, cfg, hot_customers)
    # Complaints of customers that never landed have no id: they are orphans
    # and leave here (one join serves the orphan check and the key lookup).
    # They are stored here: texts are shuffled once, to find the customers.
    resolved = materialize(resolved.where(F.col("customer_id").isNotNull()).drop("customer_uuid", "complaint_type", "severity"))
    survivors = resolved.where(~F.col("dropped"))
    keys = survivors.select("complaint_uuid", "record_seq")
    if not first_load:
        keys = keys.join(stored_complaints.select("complaint_uuid"), "complaint_uuid", "left_anti")
    start_c = 0 if first_load else _max_id(stored_complaints, "complaint_id")
    new_complaints = _first_with_ids(survivors.drop("dropped"), keys, "complaint_uuid", "complaint_id", start_c).withColumns(
        {"created_at": as_of, "updated_at": as_of})
    complaints = new_complaints.select(*stored_complaints.columns)
    if not first_load:
        complaints = stored_complaints.unionByName(complaints)

    # Complaints loaded earlier count too: their resolutions may have come
    # later, or an earlier load may have stopped before it stored them.
    new_resolutions = resolution_records.join(
        complaints.select("complaint_uuid", "complaint_id"), "complaint_uuid")
    if not first_load:
        new_resolutions = new_resolutions.join(stored_resolutions.select("resolution_seq"), "resolution_seq",
                                               "left_anti")
    # The stored status defaults to Open when the record carries none.
    new_resolutions = new_resolutions.select(
        "resolution_seq", "complaint_id", "complaint_uuid",
        F.coalesce(F.col("resolution_status"), F.lit(RESOLUTION_STATUS_DEFAULT)).alias("resolution_status"),
        "resolution_date",
        "resolution_notes", F.col("resolution_time_hours").cast("double").alias("resolution_time_hours"),
        "resolver_name", "customer_satisfaction_score", "created_at")
    resolutions = new_resolutions.select(*stored_resolutions.columns)
    if not first_load:
        resolutions = stored_resolutions.unionByName(resolutions)
    return CoreLoad(new_customers, new_complaints, new_resolutions, customers, complaints, resolutions,
                    resolved, transformed_customers)


def _first_with_ids(rows: DataFrame, keys: DataFrame, key: str, id_col: str, start: int) -> DataFrame:
    """The first of the stored ``rows`` for each ``key`` that is in ``keys``, with ids after ``start`` in record order."""
    if well_numbered(rows, "record_seq"):
        return choose(rows, keep_first(keys, key), "record_seq", id_col, start)
    return store_with_ids(keep_first(rows.join(keys.select(key).distinct(), key, "left_semi"), key), "record_seq", id_col, start)


def _max_id(df: DataFrame, col: str) -> int:
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


# ----------------------------------------------------------------- ext

EXT_CUSTOMER_REQUIRED = ("customer_uuid", "first_name", "last_name", "email")
EXT_COMPLAINT_REQUIRED = ("complaint_uuid", "complaint_type", "complaint_text", "severity", "priority",
                          "status", "complaint_ts")


def _all_present(cols: tuple) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def storable_customers(transformed: DataFrame) -> DataFrame:
    """The transformed ext customers that a load stores."""
    return transformed.where(_all_present(EXT_CUSTOMER_REQUIRED))


def ext_warehouse_customers(transformed: DataFrame, cfg: RunConfig, stored: bool = False) -> DataFrame:
    """The ext customers table: storable customers with dense ids in record order.

    If ``transformed`` is a ``stored`` table, its rows are numbered where they are.
    """
    as_of = dates.ts_literal(cfg.as_of)
    rows = storable_customers(transformed).withColumns({
        "registration_date": F.to_date("registration_ts"), "created_at": as_of, "updated_at": as_of})
    if stored and well_numbered(rows, "record_seq"):
        return choose(rows, rows.select("record_seq"), "record_seq", "customer_id")
    return store_with_ids(rows, "record_seq", "customer_id")


def _stored_fields(complaints: DataFrame, cfg: RunConfig) -> DataFrame:
    """Transformed ext complaints with the dates and number types of the stored table."""
    as_of = dates.ts_literal(cfg.as_of)
    return complaints.withColumns({
        "complaint_date": F.to_date("complaint_ts"),
        "urgency_score": F.col("urgency_score").cast("decimal(10,2)"),
        "resolution_time_hours": F.round("resolution_time_hours", 2).cast("decimal(10,2)"),
        "created_at": as_of, "updated_at": as_of})


def attach_customer_id(complaints: DataFrame, customers: DataFrame, cfg: RunConfig,
                       hot: list | None = None) -> DataFrame:
    """Complaints whose customer_uuid equals a loaded customer's, with its id."""
    ids = customers.select("customer_uuid", "customer_id")
    return salted_join(complaints, ids, "customer_uuid", "inner", hot, cfg.salt_buckets)


def derive_resolutions(complaints: DataFrame, cfg: RunConfig) -> DataFrame:
    """One resolution per loaded Resolved or Closed complaint.

    Dated at the run clock, with the complaint's imputed hours, a resolver
    picked from the pool by complaint id and a seeded satisfaction of 3..5.
    """
    finished = complaints.where(F.col("status").isin(*C.FINISHED_STATUSES))
    return finished.select(
        "complaint_id", "complaint_uuid",
        F.col("status").alias("resolution_status"),
        dates.ts_literal(cfg.as_of).alias("resolution_date"),
        F.round(F.col("resolution_time_hours"), 2).cast("decimal(10,2)").alias("resolution_time_hours"),
        F.concat(F.lit(C.RESOLVER_PREFIX),
                 (F.pmod(F.col("complaint_id"), F.lit(C.RESOLVER_POOL)) + 1).cast("string")).alias("resolver_name"),
        F.lit(C.DERIVED_RESOLUTION_NOTE).alias("resolution_notes"),
        draws.uniform_int(cfg.seed, "satisfaction", 3, 5, F.col("complaint_id")).alias("customer_satisfaction_score"),
        dates.ts_literal(cfg.as_of).alias("created_at"),
        dates.ts_literal(cfg.as_of).alias("updated_at"),
    ).withColumn("resolution_id", F.col("complaint_id"))


@dataclass
class ExtLoad:
    customers: DataFrame
    complaints: DataFrame
    resolutions: DataFrame
    transformed_customers: DataFrame
    transformed_complaints: DataFrame
    quarantine: DataFrame          # kind, record_seq, reason


def plan_ext_load(raw: RawTables, cfg: RunConfig, sev: SeverityRules,
                  hot_customers: list | None = None, keep_text: bool = True) -> ExtLoad:
    """Plan a reset-and-load of the ext warehouse from raw records.

    Without ``keep_text`` complaint texts are blank once everything derived
    from them is there, so that reports don't carry them along.
    """
    t = transform.ext_complaints(raw.complaint_records, sev, cfg)
    if not keep_text:
        t.kept = t.kept.withColumn("complaint_text", F.when(F.col("complaint_text").isNotNull(), F.lit("")))
    # Only keys and a flag of each record are shuffled to find its ids, not all fields that must be present.
    # Cleaning keeps NULLs, and dates that can't be parsed are set aside.
    present = _all_present(tuple(c.replace("complaint_ts", "complaint_date") for c in EXT_COMPLAINT_REQUIRED))
    good = raw.complaint_records.where(~transform.bad_date()).select("record_seq", "complaint_uuid", "customer_uuid", present.alias("whole"))
    plan = plan_ext_load_of(transform.ext_customers(raw.customer_records, cfg), t.kept, cfg, hot_customers, keep_first(good, "complaint_uuid"))
    plan.quarantine = t.quarantined.select(F.lit("complaint").alias("kind"), "record_seq", "reason").unionByName(plan.quarantine)
    return plan


def plan_ext_load_of(t_customers: DataFrame, t_complaints: DataFrame, cfg: RunConfig,
                     hot_customers: list | None = None, keys: DataFrame | None = None) -> ExtLoad:
    """Plan a reset-and-load of the ext warehouse from transformed customers and complaints.

    ``keys`` may give the complaints' record_seq, both uuids and whether the row is ``whole``, if that is cheaper.
    """
    bad_c = t_customers.where(~_all_present(EXT_CUSTOMER_REQUIRED))
    customers = ext_warehouse_customers(t_customers, cfg, stored=keys is None)

    # Customers are looked up and ids given on the keys alone, so the wide rows are shuffled once, to take them.
    # Rejected complaints come last, where their ids leave no gap.
    # Numbers are shorter than uuids, if each record has its own.
    name = "record_seq" if keys is None and well_numbered(t_complaints, "record_seq") else "complaint_uuid"
    if keys is None:
        keys = t_complaints.select("record_seq", "complaint_uuid", "customer_uuid", _all_present(EXT_COMPLAINT_REQUIRED).alias("whole"))
    attached = salted_join(keys, customers.select("customer_uuid", "customer_id"), "customer_uuid", "left",
                           hot_customers, cfg.salt_buckets)
    attached = attached.select(*dict.fromkeys(["record_seq", name]), "customer_id", F.when(F.col("customer_id").isNull(), "no_customer")
                               .when(~F.col("whole"), "not_null").alias("reason"))
    attached = store_with_ids(attached, "record_seq", "complaint_id", last=F.col("reason").isNotNull())
    complaints = _stored_fields(t_complaints.join(
        attached.where("reason is null").select(name, "customer_id", "complaint_id"), name), cfg)

    quarantine = (
        bad_c.select(F.lit("customer").alias("kind"), "record_seq", F.lit("not_null").alias("reason"))
        .unionByName(attached.where("reason is not null").select(F.lit("complaint").alias("kind"), "record_seq", "reason"))
    )
    return ExtLoad(customers, complaints, derive_resolutions(complaints, cfg), t_customers, t_complaints, quarantine)


# ------------------------------------------------------------- resolutions

def unresolved(complaints: DataFrame, resolution_records: DataFrame) -> DataFrame:
    """Loaded complaints with no resolution row at all (any status)."""
    return complaints.select("complaint_id", "complaint_uuid").join(
        resolution_records.select("complaint_uuid"), "complaint_uuid", "left_anti").select(
        "complaint_id", "complaint_uuid")


def sample_resolutions(candidates: DataFrame, k: int, cfg: RunConfig) -> DataFrame:
    """Placeholder resolutions for min(k, n) candidates drawn uniformly.

    The draw orders candidates by a seeded hash of their id and keeps the
    first k: a bounded top-k merged from per-task top-k lists. Status is
    uniform over the workflow states; finished ones get a date 1..30 days
    before the run clock and 1..168 hours.
    """
    seed = cfg.seed
    cid = F.col("complaint_id")
    picked = candidates.withColumn("_h", draws.unit(seed, "sample_pick", cid)).orderBy("_h", "complaint_id").limit(k)
    status = draws.pick(seed, "sample_status", C.STATUSES, cid)
    finished = F.col("resolution_status").isin(*C.FINISHED_STATUSES)
    days = draws.uniform_int(seed, "sample_days", 1, 30, cid)
    hours = draws.uniform_int(seed, "sample_hours", 1, 168, cid)
    out = picked.select("complaint_id", "complaint_uuid", status.alias("resolution_status"))
    return out.select(
        "complaint_id", "complaint_uuid", "resolution_status",
        F.when(finished, dates.ts_literal(cfg.as_of) - F.make_dt_interval(days)).alias("resolution_date"),
        F.when(finished, hours).cast("int").alias("resolution_time_hours"),
        F.concat(F.lit("Sample resolution for complaint "), cid.cast("string"),
                 F.when(finished, F.concat(F.lit(" - "), F.col("resolution_status"), F.lit(" after "),
                                           hours.cast("string"), F.lit(" hours"))).otherwise(F.lit("")))
        .alias("resolution_notes"),
    )


# ----------------------------------------------------------- incremental rules

def insert_if_absent(incoming: DataFrame, stored_keys: DataFrame, key: str) -> DataFrame:
    """Rows to append: first per key in record_seq order among incoming rows
    whose key is not stored. NULL keys are never inserted."""
    fresh = incoming.where(F.col(key).isNotNull()).join(stored_keys.select(key), key, "left_anti")
    return keep_first(fresh, key)


def merge_latest(stored: DataFrame | None, incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Upsert: per non-NULL key, the values of the record with the largest
    record_seq win; ``versions`` counts every record seen for the key.

    Planned as one aggregate (max_by over a struct plus a sum), which
    combines map-side, so a key with many versions never gathers in one task.
    """
    inc = incoming.where(F.col(key).isNotNull()).select(key, "record_seq", *columns).withColumn("versions", F.lit(1).cast("long"))
    both = inc if stored is None else stored.select(key, "record_seq", *columns, "versions").unionByName(inc)
    payload = F.struct("record_seq", *columns)
    agg = both.groupBy(key).agg(F.max_by(payload, F.col("record_seq")).alias("_p"),
                                F.sum("versions").cast("long").alias("versions"))
    return agg.select(key, F.col("_p.record_seq").alias("record_seq"), "versions",
                      *[F.col(f"_p.{c}").alias(c) for c in columns])


def checked_complaints(records: DataFrame, customers: DataFrame, sev: SeverityRules, cfg: RunConfig, hot: list | None = None) -> DataFrame:
    """Ext fields of every record with ``customer_id`` and the ``reason`` why it can't be stored, NULL if it can."""
    rows = salted_join(transform.ext_complaint_fields(records, sev, cfg), customers.select("customer_uuid", "customer_id"),
                       "customer_uuid", "left", hot, cfg.salt_buckets)
    return rows.withColumn("reason", F.when(F.col("complaint_date").isNotNull() & F.col("complaint_ts").isNull(), "bad_date")
                           .when(F.col("customer_id").isNull(), "no_customer")
                           .when(~_all_present(EXT_COMPLAINT_REQUIRED), "not_null"))


def upsert_complaints(stored: DataFrame | None, records: DataFrame, customers: DataFrame, sev: SeverityRules,
                      cfg: RunConfig, hot: list | None = None) -> tuple[DataFrame, DataFrame]:
    """(ext complaints after the update, rejected records with a reason).

    Of the stored row and all valid records of a uuid the one with the largest
    record_seq wins. Stored complaints keep their id, new ones get the next.
    """
    rows = checked_complaints(records, customers, sev, cfg, hot)
    rejected = rows.where("reason is not null").select("record_seq", "reason")
    valid = rows.where("reason is null").withColumn("_newest", -F.col("record_seq"))
    latest = _stored_fields(keep_first(valid, "complaint_uuid", "_newest"), cfg).select(
        *[f.name for f in schemas.EXT_COMPLAINTS if f.name != "complaint_id"])
    if stored is None:
        return store_with_ids(latest, "record_seq", "complaint_id"), rejected
    latest = materialize(latest)
    known = stored.select("complaint_uuid", "complaint_id", F.col("record_seq").alias("_seq"))
    met = latest.join(known, "complaint_uuid", "left")
    changed = met.where(F.col("record_seq") > F.col("_seq")).drop("_seq")
    fresh = store_with_ids(latest.join(known, "complaint_uuid", "left_anti"), "record_seq", "complaint_id", _max_id(stored, "complaint_id"))
    same = stored.join(changed.select("complaint_uuid"), "complaint_uuid", "left_anti")
    return same.unionByName(changed).unionByName(fresh), rejected
