"""Cleaning and enrichment of raw customer and complaint records.

Two profiles share the building blocks:

* core: scrub text, parse dates, re-derive severity from keywords, recode
  demographics, add calendar and size fields, drop incomplete and orphaned
  complaints (repeats are kept and resolved later by the insert-only load);
* ext: trim fields, clean contact data, score urgency and sentiment, impute
  handling hours, keep the first record per uuid, quarantine bad dates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.config import FINISHED_STATUSES, NEGATIVE_WORDS, POSITIVE_WORDS, RunConfig
from casework.functions import dates, draws, rules, text
from casework.operators.joins import salted_join
from casework.operators.numbered import choose, well_numbered
from casework.operators.prepare import complaint_complete, keep_first
from casework.functions.rules import SeverityRules


# ---------------------------------------------------------------- core

def demographics(customers: DataFrame) -> DataFrame:
    """Recode age group, region, customer type and gender in place."""
    return customers.withColumns({
        "age_group": rules.age_group("age_group"),
        "region": rules.region("region"),
        "customer_type": rules.customer_type("customer_type"),
        "gender": rules.gender("gender"),
    })


def core_customers(customer_records: DataFrame) -> DataFrame:
    """Customers with a uuid, recoded; repeated records are kept."""
    return demographics(customer_records.where(F.col("customer_uuid").isNotNull()))


def enrich_core_complaints(complaints: DataFrame, sev: SeverityRules, cfg: RunConfig) -> DataFrame:
    """Add the core derived fields to raw complaint rows (no rows removed).

    Adds complaint_text_clean, complaint_ts, severity_derived and the
    calendar, age, size and rank fields.
    """
    clean = text.clean_text("complaint_text")
    df = complaints.withColumns({
        "complaint_text_clean": clean,
        "complaint_ts": dates.parse_timestamp("complaint_date"),
    })
    df = rules.classify_into(df, sev, "complaint_text_clean", "severity", "severity_derived")
    return df.withColumns({
        **dates.core_calendar("complaint_ts"),
        "complaint_age_days": dates.elapsed_days("complaint_ts", cfg.as_of),
        "complaint_text_length": text.code_points("complaint_text_clean"),
        "complaint_word_count": text.word_count("complaint_text_clean"),
        "severity_numeric": sev.level("severity_derived"),
        "is_high_priority": rules.is_high_priority("severity_derived"),
    })


CORE_COMPLAINT_COLUMNS = [
    "record_seq", "complaint_uuid", "customer_uuid", "complaint_type", "severity",
    "complaint_text", "complaint_date", "complaint_year", "complaint_month",
    "complaint_day_of_week", "complaint_hour", "complaint_age_days", "complaint_text_length",
    "complaint_word_count", "severity_numeric", "is_high_priority",
]


def core_complaints(complaint_records: DataFrame, customers: DataFrame, sev: SeverityRules,
                    cfg: RunConfig, hot_customers: list | None = None,
                    extra: list[str] | None = None) -> DataFrame:
    """Transformed core complaints: complete, with a known customer, enriched.

    ``customers`` are the kept customer records (repeats allowed). The
    orphan check is a semi join on customer_uuid with hot customers split.
    """
    enriched = enrich_core_complaints(complaint_records, sev, cfg).where(complaint_complete())
    known = customers.select("customer_uuid").distinct()
    kept = salted_join(enriched, known, "customer_uuid", "left_semi", hot_customers, cfg.salt_buckets)
    return kept.select(*core_projection(extra))


def core_complaints_in_place(complaint_records: DataFrame, customers: DataFrame, sev: SeverityRules, cfg: RunConfig,
                             hot_customers: list | None = None, extra: list[str] | None = None) -> DataFrame:
    """``core_complaints`` of stored records, whose texts are not shuffled if the records' numbers allow it."""
    if not well_numbered(complaint_records, "record_seq"):
        return core_complaints(complaint_records, customers, sev, cfg, hot_customers, extra)
    known = salted_join(complaint_records.select("record_seq", "customer_uuid"), customers.select("customer_uuid").distinct(),
                        "customer_uuid", "left_semi", hot_customers, cfg.salt_buckets)
    enriched = enrich_core_complaints(choose(complaint_records, known, "record_seq"), sev, cfg)
    return enriched.where(complaint_complete()).select(*core_projection(extra))


def core_projection(extra: list[str] | None = None) -> list[Column]:
    """Enriched columns renamed to the transform_core output columns."""
    return [
        F.col("record_seq"), F.col("complaint_uuid"), F.col("customer_uuid"), F.col("complaint_type"),
        F.col("severity_derived").alias("severity"),
        F.col("complaint_text_clean").alias("complaint_text"),
        F.col("complaint_ts").alias("complaint_date"),
        *[F.col(c) for c in CORE_COMPLAINT_COLUMNS[7:]],
        *[F.col(c) for c in (extra or [])],
    ]


# ----------------------------------------------------------------- ext

EXT_CUSTOMER_COLUMNS = [
    "record_seq", "customer_uuid", "first_name", "last_name", "full_name", "email",
    "email_domain", "phone", "age_group", "region", "customer_type", "gender",
    "registration_ts", "tenure_days", "customer_segment",
]


def ext_customer_fields(customers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Contact fields, names, tenure and segment, row by row."""
    df = customers.withColumns({
        "email": text.clean_email("email"),
        "phone": text.clean_phone("phone"),
        "first_name": text.clean_name("first_name"),
        "last_name": text.clean_name("last_name"),
        "registration_ts": dates.parse_timestamp("registration_date"),
    })
    df = df.withColumns({
        "email_domain": text.email_domain("email"),
        "full_name": text.full_name("first_name", "last_name"),
        "tenure_days": dates.elapsed_days("registration_ts", cfg.as_of),
    })
    return df.withColumn("customer_segment", rules.customer_segment("customer_type", "tenure_days"))


def ext_customers(customer_records: DataFrame, cfg: RunConfig, first: Callable = keep_first) -> DataFrame:
    """First record per customer_uuid (NULL is one key), as ``first`` finds it, cleaned."""
    return ext_customer_fields(first(customer_records, "customer_uuid"), cfg).select(
        *EXT_CUSTOMER_COLUMNS, "created_at")


EXT_COMPLAINT_COLUMNS = [
    "record_seq", "complaint_uuid", "customer_uuid", "complaint_type", "severity",
    "complaint_text", "status", "channel", "priority", "complaint_ts", "complaint_length",
    "word_count", "complaint_day_of_week", "complaint_month", "complaint_hour", "is_weekend",
    "severity_score", "urgency_score", "sentiment",
]


def impute_hours(status: Column | str, severity: Column | str, key: Column, sev: SeverityRules,
                 seed: int) -> Column:
    """Handling hours drawn from Normal(mean, sd) of the severity tier for
    Resolved and Closed rows (unknown severities use the lowest tier's law,
    no clamping); NULL for every other status."""
    st = F.col(status) if isinstance(status, str) else status
    mean, sd = sev.hours_law(severity)
    z = draws.standard_normal(seed, "resolution_hours", key)
    return F.when(st.isin(*FINISHED_STATUSES), mean + sd * z).cast("double")


def ext_complaint_fields(complaints: DataFrame, sev: SeverityRules, cfg: RunConfig) -> DataFrame:
    """Trimmed fields, parsed time, sizes, calendar, urgency, sentiment, hours."""
    df = complaints.withColumns({
        c: text.strip_ws(c) for c in ("complaint_text", "complaint_type", "severity", "status", "channel")
    }).withColumn("complaint_ts", dates.parse_timestamp("complaint_date"))
    df = rules.sentiment_into(df, "complaint_text", NEGATIVE_WORDS, POSITIVE_WORDS)
    df = df.withColumns({
        "complaint_length": text.code_points("complaint_text"),
        "word_count": text.word_count("complaint_text"),
        **dates.ext_calendar("complaint_ts"),
        "severity_score": sev.score("severity"),
        "resolution_time_hours": impute_hours("status", "severity", F.col("record_seq"), sev, cfg.seed),
    })
    return df.withColumn("urgency_score", rules.urgency("severity_score", "priority"))


def bad_date(complaint_date: str = "complaint_date") -> Column:
    """A date that is present but cannot be parsed."""
    return F.col(complaint_date).isNotNull() & dates.parse_timestamp(complaint_date).isNull()


@dataclass
class ExtComplaints:
    kept: DataFrame         # first record per uuid, enriched
    quarantined: DataFrame  # records with an unparseable date


def ext_complaints(complaint_records: DataFrame, sev: SeverityRules, cfg: RunConfig, first: Callable = keep_first) -> ExtComplaints:
    """Quarantine bad dates, keep the first record per uuid, as ``first`` finds it, and enrich it."""
    quarantined = complaint_records.where(bad_date()).withColumn("reason", F.lit("bad_date"))
    good = complaint_records.where(~bad_date())
    kept = ext_complaint_fields(first(good, "complaint_uuid"), sev, cfg)
    return ExtComplaints(kept=kept.select(*EXT_COMPLAINT_COLUMNS, "resolution_time_hours", "created_at"),
                         quarantined=quarantined)
